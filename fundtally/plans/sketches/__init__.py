"""Approximate aggregations based on bounded-size sketches."""
