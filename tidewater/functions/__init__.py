"""Column expressions used by the jobs. All run inside the JVM except
``compact_json_without_nulls``, an Arrow-batched pandas UDF."""
