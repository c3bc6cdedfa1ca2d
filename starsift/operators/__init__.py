"""DataFrame-to-DataFrame operators. Unless documented otherwise, they take cleaned reviews and work per category."""
