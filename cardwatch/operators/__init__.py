"""Reusable DataFrame transformations for the load and analytics jobs."""
