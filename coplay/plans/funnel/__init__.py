"""Participant funnel, from the intake questionnaire to game completion."""
