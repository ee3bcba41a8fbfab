"""keyline: load character-separated text into typed, keyed tables with Spark.

Files are split into records, fields are bound to columns by position,
converted and validated against a declared schema, resolved by primary key
(upsert, column merge, delete) and written either as key-grouped, sorted
Parquet table files or in bounded batches to an external keyed store.
"""

from keyline.spec import TableSpec, load_spec, target_specs

__all__ = ["TableSpec", "load_spec", "target_specs"]
