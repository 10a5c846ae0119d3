"""shredlake: load collections of nested JSON documents into keyed relational tables with Spark.

The library shreds JSON objects and arrays into typed rows, normalises them into entity,
lookup, bridge and child tables with stable surrogate ids, merges new batches so that a
rerun changes nothing, validates keys and constraints, pivots, and exports rows back to
JSON.  Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__version__ = "0.1.0"
