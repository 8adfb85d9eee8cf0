"""Build the star schema from a flat export of order lines."""
