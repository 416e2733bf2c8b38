"""Market data pipelines for option quotes and listed companies.

Covers the archive, dashboard, feature engineering and pricing models.
"""
