"""DuckDB reference SQL defining the expected results of the profiling queries."""

from tillhouse.cleaning.sql import NORMALIZE_LINES
from tillhouse.functions.sql import (
    parse_customer_number,
    parse_export_time,
    percentage,
    price,
    quantity,
    trimmed,
)
from tillhouse.sources.sql import RAW_ROWS, UNION_SOURCES

PROFILE_SOURCES = f"""
WITH rows AS ({UNION_SOURCES})
SELECT fuente, count(*) AS filas, filas - count(DISTINCT rows) AS filas_duplicadas,
    count(*) FILTER (quantity <= 0) AS cantidad_no_positiva,
    {percentage("cantidad_no_positiva", "filas")} AS cantidad_no_positiva_pct,
    min(quantity) AS cantidad_min, max(quantity) AS cantidad_max,
    count(*) FILTER (unit_price <= 0) AS precio_no_positivo,
    {percentage("precio_no_positivo", "filas")} AS precio_no_positivo_pct,
    min(unit_price) AS precio_min, max(unit_price) AS precio_max,
    count(DISTINCT stock_code) AS codigos_unicos,
    count(*) FILTER (regexp_matches(stock_code, '^[A-Za-z]')) AS codigos_con_letra,
    {percentage("codigos_con_letra", "filas")} AS codigos_con_letra_pct,
    (SELECT count(*) FROM (
        SELECT stock_code FROM rows AS same
        WHERE same.fuente = rows.fuente AND stock_code IS NOT NULL
        GROUP BY stock_code HAVING count(DISTINCT description) > 1)) AS codigos_con_variacion,
    count(*) FILTER (customer_id IS NULL) AS sin_cliente,
    {percentage("sin_cliente", "filas")} AS sin_cliente_pct,
    min({parse_export_time("invoice_date")}) AS fecha_min,
    max({parse_export_time("invoice_date")}) AS fecha_max,
    filas - count({parse_export_time("invoice_date")}) AS fechas_ilegibles,
    count(DISTINCT country) AS paises_unicos
FROM rows GROUP BY fuente
"""

_FIELD_VALUES = f"""
SELECT fuente, campo, valor, true AS presente
FROM (SELECT * EXCLUDE (fecha_archivo) FROM ({RAW_ROWS}))
UNPIVOT INCLUDE NULLS (valor FOR campo IN (COLUMNS(* EXCLUDE (fuente))))
"""

_FIELDS = """
SELECT fuente, unnest(range(1, 9))::INTEGER AS posicion,
    unnest(string_split(header, ',')) AS columna,
    unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price',
            'customer_id', 'country']) AS campo,
    unnest(['string', 'string', 'string', 'int', 'timestamp_ntz', 'decimal(18,4)', 'bigint',
            'string']) AS tipo
FROM (VALUES
    ('transacciones_diarias',
     'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'),
    ('historico', 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country')
) AS layouts(fuente, header)
"""

PROFILE_NULLS = f"""
SELECT fuente, campo AS columna, count(presente) AS filas, filas - count(valor) AS nulos,
    count(*) FILTER ({trimmed("valor")} = '') AS en_blanco, count(DISTINCT valor) AS distintos
FROM ({_FIELDS}) LEFT JOIN ({_FIELD_VALUES}) USING (fuente, campo)
GROUP BY fuente, campo
"""

PROFILE_COLUMN_TYPES = f"""
SELECT fuente, posicion, columna, tipo, count(valor) AS valores,
    count(valor) FILTER (misfit) AS ilegibles, min(valor) FILTER (misfit) AS ejemplo
FROM ({_FIELDS}) LEFT JOIN (
    SELECT *, CASE campo
        WHEN 'quantity' THEN {quantity("valor")} IS NULL
        WHEN 'invoice_date' THEN {parse_export_time("valor")} IS NULL
        WHEN 'unit_price' THEN {price("valor")} IS NULL
        WHEN 'customer_id' THEN {parse_customer_number("valor")} IS NULL
    END AS misfit
    FROM ({_FIELD_VALUES})
) USING (fuente, campo)
GROUP BY ALL
"""

PROFILE_DESCRIPTION_VARIANTS = f"""
SELECT fuente, stock_code, count(DISTINCT description) AS variantes,
    list_sort(list(DISTINCT description)) AS descripciones, count(*) AS filas,
    stock_code = min(stock_code) OVER (PARTITION BY fuente) AS es_ejemplo
FROM ({UNION_SOURCES}) WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY fuente, stock_code HAVING variantes > 1
"""

PROFILE_EXAMPLES = f"""
SELECT fuente, campo,
    row_number() OVER (PARTITION BY fuente, campo ORDER BY valor)::INTEGER AS posicion, valor
FROM (SELECT DISTINCT * FROM ({_FIELD_VALUES}) WHERE valor IS NOT NULL)
QUALIFY posicion <= CASE campo WHEN 'stock_code' THEN 10 WHEN 'invoice_date' THEN 5 END
"""

PROFILE_TOP_COUNTRIES = f"""
SELECT fuente,
    row_number() OVER (PARTITION BY fuente ORDER BY count(*) DESC, country)::INTEGER AS posicion,
    country, count(*) AS filas
FROM ({UNION_SOURCES}) WHERE country IS NOT NULL GROUP BY fuente, country QUALIFY posicion <= 5
"""

APPROX_HEAVY_KEYS = f"""
SELECT campo, valor, count(*) AS filas, filas_total
FROM (
    SELECT stock_code, customer_id, country, count(*) OVER () AS filas_total
    FROM ({NORMALIZE_LINES})
) UNPIVOT (valor FOR campo IN (stock_code, customer_id, country))
GROUP BY ALL HAVING filas * 100 >= filas_total
"""
