"""Jobs that prepare and validate the correction lookup tables."""
