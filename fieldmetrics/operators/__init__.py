"""Reusable DataFrame transformations. None of them requires a large group to fit in a single task."""
