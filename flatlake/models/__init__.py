"""Fitted models: price indices, regressions, valuation, segmentation, imputation, forecasts and similarity search."""
