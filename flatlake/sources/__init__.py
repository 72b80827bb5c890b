"""Readers for input tables, CSV snapshots, paginated JSON, landed batches, lake listings and remote services."""
