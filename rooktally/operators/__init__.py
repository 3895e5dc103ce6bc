"""General DataFrame operators: selections, aggregates, joins, sorts and sketches."""
