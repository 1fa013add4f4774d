"""Reusable relational operators built from DataFrame transformations."""
