"""Data quality audits for the feeds: freshness, completeness, anomalies, catalog coverage and reconciliation."""
