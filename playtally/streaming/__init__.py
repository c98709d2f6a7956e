"""Structured Streaming jobs that keep tables up to date, handling arbitrarily late and out-of-order data."""
