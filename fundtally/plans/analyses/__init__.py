"""Analyses of funds, outcomes, reviews and assessors that go beyond the standard reports."""
