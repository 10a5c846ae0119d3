"""Generic table operators: shredding, keys and ids, merges, checks, pivots, export, graphs."""
