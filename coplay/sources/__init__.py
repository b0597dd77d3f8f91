"""Readers for the study's raw inputs, and result storage for resumable jobs."""
