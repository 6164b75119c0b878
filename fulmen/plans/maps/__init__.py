"""Jobs that build the datasets for lightning maps and climatologies."""
