"""Text preprocessing for language model training: filtering, deduplication, formatting, packing and search.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for an overview.
"""
