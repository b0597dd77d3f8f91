"""Operators for study participant data: questionnaires, attrition, invitations and payments."""
