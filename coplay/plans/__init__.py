"""Predefined jobs that run on a folder of the study's raw tables.

Every job takes ``(spark, source)`` and returns a DataFrame. Jobs that also write files take an
``output`` folder, which defaults to scratch storage. A ``.sql`` file next to a job is its DuckDB
reference implementation; the tests compare the results of the two.
"""
