"""Descriptive statistics, model fitting and prediction scoring.

Every pass over rows or clusters is a Spark aggregation. Only results whose size depends on the
number of parameters are collected to the driver.
"""
