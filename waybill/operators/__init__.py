"""Reusable DataFrame transformations that don't modify any table."""
