"""Reusable DataFrame transformations that scale to very large groups."""
