"""Pilot export parsing and attrition reporting."""
