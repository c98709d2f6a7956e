"""The daily video KPI table: playback classification, aggregation, loading and analysis."""
