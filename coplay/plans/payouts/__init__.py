"""Scores, earnings and payout files."""
