"""Warehouse-logistics lakehouse jobs on PySpark: file ingestion, staging and customer KPIs."""

__version__ = "0.2.0"
