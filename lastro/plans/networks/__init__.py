"""Graph analysis of relationships between institutions."""
