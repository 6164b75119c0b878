"""Data quality monitoring for the delivered products and the instrument."""
