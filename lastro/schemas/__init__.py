"""Explicit schemas for all input and output tables. Schema inference is never used."""
