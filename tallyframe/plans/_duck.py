"""DuckDB SQL fragments shared by the DuckDB statements of several queries."""

# Invoice time text read as M/d/yyyy H:mm (unpadded month, day, hour), null when it does not match.
INVOICE_TS = (
    "(CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END)"
)
INVOICE_DAY = f"CAST({INVOICE_TS} AS DATE)"
