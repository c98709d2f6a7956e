"""Queries that run individual job steps in isolation on a full feed.

Use them to inspect intermediate results when debugging an unexpected metric, or as usage examples.
"""
