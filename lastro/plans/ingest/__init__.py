"""Ingestion of raw API responses into staging tables, and staging table maintenance."""
