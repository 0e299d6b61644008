"""Toll-road deliveries: unpack archives, parse their three file formats and combine the rows by position."""
