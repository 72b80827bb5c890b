"""Analytics views for a dashboard of flat prices and home loan rates.

Each function accepts either raw source records or rows from a loaded table. Functions that identify individual
sales also require the source's ``record_id``.
"""
