"""Video consumption reporting on Apache Spark: KPI tables, loads, audits and audience analyses."""

__version__ = "0.1.0"
