"""Generic DataFrame operators, independent of the catalogue: merges, joins, ranking and statistics."""
