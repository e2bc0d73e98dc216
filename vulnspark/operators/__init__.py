"""Reusable DataFrame operators for building query plans."""
