"""DataFrame operators: dedup, joins and lookups, keys, splits, scaling, statistics."""
