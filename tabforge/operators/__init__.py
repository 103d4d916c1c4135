"""Reusable DataFrame operators and fitted transforms."""
