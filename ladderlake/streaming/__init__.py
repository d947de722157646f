"""Structured Streaming jobs that keep stored tables up to date, and utilities to replay stored input through them."""
