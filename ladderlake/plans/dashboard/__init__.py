"""Datasets for the curated countries dashboard."""
