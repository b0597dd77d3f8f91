"""Hypothesis tests, Bayesian fits and prediction scoring."""
