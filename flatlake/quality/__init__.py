"""Data quality checks for invalid records, records dropped by cleaning and records that were never delivered."""
