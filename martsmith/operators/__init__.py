"""Reusable DataFrame operators: joins, cleaning, key resolution, order statistics."""
