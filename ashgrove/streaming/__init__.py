"""Results kept current while new records arrive."""
