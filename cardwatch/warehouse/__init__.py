"""Warehouse storage and incremental loads."""
