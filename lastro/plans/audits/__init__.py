"""Data-quality audits of staging tables and statements, and cross-source reconciliation."""
