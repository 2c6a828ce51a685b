"""Column functions for star ratings and vectors."""
