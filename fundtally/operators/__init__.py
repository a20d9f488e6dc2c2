"""Reusable DataFrame transformations that tolerate heavily skewed keys."""
