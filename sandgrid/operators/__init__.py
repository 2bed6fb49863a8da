"""Reusable DataFrame operators: filters, profiles, numbering, sketches, replication, joins, projections."""
