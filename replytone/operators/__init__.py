"""DataFrame operators: filters, joins, aggregates, windows, ordering and sentiment scoring."""
