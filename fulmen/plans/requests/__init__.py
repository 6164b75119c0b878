"""Jobs that process a queue of user requests."""
