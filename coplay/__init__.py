"""Spark jobs for online behavioural experiments.

Transforms raw game logs and questionnaire exports into analysis tables, network metrics,
hypothesis test results, invitation lists and payment ledgers.
"""

__version__ = "0.1.0"

# Default seed for all random operations, so that reruns are reproducible.
DEFAULT_SEED = 2017
