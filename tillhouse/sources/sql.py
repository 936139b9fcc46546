"""DuckDB reference queries that define the expected output of reading the exports."""

from tillhouse.functions.sql import price, quantity

RAW_ROWS = """
SELECT nullif(COLUMNS(* EXCLUDE (fuente, fecha_archivo)), ''), fuente, fecha_archivo
FROM (
    SELECT *, 'transacciones_diarias' FROM raw_diario
    UNION ALL SELECT *, NULL, 'historico' FROM raw_historico_a
    UNION ALL SELECT *, NULL, 'historico' FROM raw_historico_b
) AS exports(invoice_no, stock_code, description, quantity, invoice_date, unit_price,
             customer_id, country, fecha_archivo, fuente)
"""

TYPED_ROWS = f"""
SELECT * REPLACE ({quantity("quantity")} AS quantity, {price("unit_price")} AS unit_price)
FROM ({RAW_ROWS})
"""

UNION_SOURCES = f"SELECT * EXCLUDE (fecha_archivo) FROM ({TYPED_ROWS})"
