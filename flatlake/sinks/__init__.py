"""Writers for raw and curated batches, the sales and rates tables, keyed tables and the load manifest."""
