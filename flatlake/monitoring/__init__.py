"""Monitoring across datasets, based on source probes, the lake's object listing and the load manifest."""
