"""DataFrame operators of the geocoder: filters, joins, aggregations and geometry."""
