"""Reusable DataFrame transformations: curation, period selection and skew-resistant primitives."""
