"""Reusable DataFrame steps composed by the reports."""
