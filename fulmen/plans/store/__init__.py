"""Jobs that maintain and export the store of corrected flashes."""
