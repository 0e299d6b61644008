"""Readers for stored tables, API responses, file directories, archives, text reports and databases."""
