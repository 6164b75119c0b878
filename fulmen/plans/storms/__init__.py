"""Jobs that cluster events into groups, groups into flashes, and flashes into storms."""
