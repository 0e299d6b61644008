"""Star schema: the conglomerate dimension, revenue fact table, full build and reports."""
