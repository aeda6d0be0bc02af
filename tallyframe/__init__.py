"""tallyframe: PySpark jobs for exploring, cleaning and summarising retail invoice and flight route tables.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column`` functions that
compose with ``DataFrame.transform``. All work runs on Spark's built-in engine; Python code only
builds query plans, except for the user-defined function examples in ``functions.udfs``.

Layout:

- ``sources``: Parquet tables, raw text files with line numbers, CSV and JSON ingestion.
- ``functions``: column expressions for dates, text, numbers, nested types and JSON.
- ``operators``: row, null, aggregate, window, statistics, sampling and layout operators.
- ``plans``: the named queries over the invoice and flight tables, each beside its DuckDB SQL.
- ``streaming``: Structured Streaming versions of the ingestion and daily totals jobs.
- ``catalog``: the named queries by name; ``python -m tallyframe <query> <folder> <output>`` runs one.
"""

__version__ = "0.1.0"
