"""Approximate statistics and fitted models."""
