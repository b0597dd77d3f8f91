"""Questionnaire traits and how they relate to cooperation."""
