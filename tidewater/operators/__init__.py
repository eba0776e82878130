"""DataFrame operators: projections, joins, aggregates, windows, sets, change capture,
nested documents, vectors and audits."""
