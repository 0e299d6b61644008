"""Machine learning models and scores based on the income statements."""
