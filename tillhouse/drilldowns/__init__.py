"""Drill-down queries that provide the detail behind reports and load logs."""
