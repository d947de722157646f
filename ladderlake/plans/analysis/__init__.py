"""Exact analyses of the panel: trends, rankings and regions."""
