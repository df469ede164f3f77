"""Reusable DataFrame operators for questionnaire tables."""
