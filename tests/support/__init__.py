"""Test data builders. All names and passport, phone and card numbers are synthetic."""
