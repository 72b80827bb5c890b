"""Jobs that load records from a source through the raw and curated zones into the tables."""
