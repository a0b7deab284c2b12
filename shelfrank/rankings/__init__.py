"""Product rankings computed from raw logs: the two daily models and their variants."""
