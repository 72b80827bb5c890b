"""Predefined jobs and reports. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only reads the input tables, sets dates and parameters, and calls the library. Plans that write data use
a scratch directory on shared storage, which is kept until the application exits.
"""
