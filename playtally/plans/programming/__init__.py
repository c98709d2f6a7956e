"""Performance metrics for series, episodes and clips."""
