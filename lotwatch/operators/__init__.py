"""Reusable DataFrame operators: filters, joins, aggregations, ordering and graph walks.

Generic operators take column names; only the plans know the catalogue's schemas.
"""
