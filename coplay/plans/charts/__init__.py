"""Counts and chart data for the reports."""
