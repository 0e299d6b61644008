"""Extracts of the supervised-entity registry and the company dimension built from it."""
