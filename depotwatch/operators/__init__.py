"""Reusable DataFrame transformations that handle data skew, so no single warehouse can overload a task."""
