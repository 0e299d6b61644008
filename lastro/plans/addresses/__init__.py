"""Address cleaning and address history for head offices and branches."""
