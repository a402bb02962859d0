"""The queries: KPIs, layer builds, data quality and analytics."""
