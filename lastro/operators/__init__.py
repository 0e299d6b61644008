"""Reusable DataFrame transformations. None of them collects an unbounded group into a single task."""
