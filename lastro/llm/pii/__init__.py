"""PII detection using validated regex matches and a semi-Markov conditional random field. See `scan` for the API."""
