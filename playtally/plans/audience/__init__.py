"""Audience analytics: reach, retention, accounts and households, and series affinity."""
