"""Named queries. Each is a function of ``(spark, folder)`` that reads the tables under ``folder``
and returns a DataFrame; the DuckDB SQL beside it states the same result for testing."""
