"""Relational building blocks: projections, filters, joins, aggregates, ordering and unions."""
