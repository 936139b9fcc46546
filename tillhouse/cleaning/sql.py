"""DuckDB reference SQL defining the expected results of the cleaning queries."""

from tillhouse.functions.sql import parse_customer_number, parse_export_time, trimmed
from tillhouse.sources.sql import TYPED_ROWS

_NORMALIZED = f"""
SELECT *, fecha_utc::DATE AS fecha_dia, customer_id = 'UNKNOWN' AS es_invitado,
    CASE WHEN quantity > 0 THEN 'VENTA' WHEN quantity < 0 THEN 'DEVOLUCION' ELSE 'AJUSTE' END
        AS tipo_linea
FROM (
    SELECT * REPLACE (
            upper({trimmed("stock_code")}) AS stock_code,
            coalesce({trimmed("description")}, '') AS description,
            coalesce({parse_customer_number("customer_id")}, 'UNKNOWN') AS customer_id),
        {parse_export_time("invoice_date")} AS fecha_utc
    FROM ({TYPED_ROWS})
)
"""

NORMALIZE_LINES = f"SELECT * EXCLUDE (fecha_archivo) FROM ({_NORMALIZED})"

DELIVERED_LINES = (
    f"SELECT * FROM ({_NORMALIZED}) WHERE fuente = 'transacciones_diarias'"
)

DEDUP_ORDER = """
fuente <> 'historico', fecha_utc NULLS LAST, customer_id, country NULLS LAST,
nullif(description, '') NULLS LAST, invoice_date NULLS LAST
"""

DEDUP_CROSS_SOURCE = f"""
SELECT *, count(*) OVER line AS copias
FROM ({NORMALIZE_LINES})
WINDOW line AS (PARTITION BY invoice_no, stock_code, quantity, unit_price)
QUALIFY row_number() OVER (line ORDER BY {DEDUP_ORDER}) = 1
"""

AMOUNT = "try_cast(round(quantity * unit_price::DECIMAL(28, 4), 2) AS DECIMAL(18, 2))"

EXTENDED_REASON = f"""CASE
    WHEN coalesce(stock_code, '') = '' THEN 'stock_code_vacio'
    WHEN fecha_utc IS NULL THEN 'fecha_no_parseable'
    WHEN tipo_linea = 'VENTA' AND unit_price <= 0 THEN 'precio_unitario_no_positivo_en_venta'
    WHEN quantity IS NULL THEN 'cantidad_nula'
    WHEN unit_price IS NULL THEN 'precio_nulo'
    WHEN length(stock_code) > 20 THEN 'codigo_no_normalizable'
    WHEN unit_price < 0 OR coalesce(length(invoice_no), 51) > 50
        OR coalesce(length(country), 101) > 100 OR {AMOUNT} IS NULL THEN 'restriccion_de_tabla'
END"""

VALID_LINES = f"""
SELECT * FROM ({DEDUP_CROSS_SOURCE}) WHERE (tipo_linea = 'VENTA' AND unit_price <= 0) IS NOT TRUE
"""

CLEAN_LINES = f"SELECT * FROM ({DEDUP_CROSS_SOURCE}) WHERE {EXTENDED_REASON} IS NULL"


def fact_lines_sql(lines_sql: str, extra_columns: str = "") -> str:
    key_parts = (
        "fuente",
        "invoice_no",
        "stock_code",
        "customer_id",
        "fecha_utc::VARCHAR || '+00:00'",
        "quantity::VARCHAR",
        "unit_price::VARCHAR",
    )
    natural_key = " || '|' || ".join(
        f"coalesce({part}, '<NULL>')" for part in key_parts
    )
    return f"""
    SELECT {natural_key} AS natural_key, invoice_no, stock_code, customer_id, fecha_utc, fecha_dia,
        country AS pais, quantity AS cantidad, unit_price AS precio_unitario,
        if(tipo_linea = 'VENTA', {AMOUNT}, 0)::DECIMAL(18, 2) AS revenue_bruto,
        if(tipo_linea = 'DEVOLUCION', -{AMOUNT}, 0)::DECIMAL(18, 2) AS revenue_devolucion,
        (revenue_bruto - revenue_devolucion)::DECIMAL(18, 2) AS revenue_neto, tipo_linea, fuente,
        {extra_columns}
    FROM ({lines_sql})
    """


def products_sql(lines_sql: str) -> str:
    return f"""
    SELECT stock_code, coalesce(nullif(description, ''), 'SIN_DESCRIPCION') AS nombre_canonico,
        'SIN_CATEGORIA' AS categoria, true AS activo
    FROM ({lines_sql}) WHERE stock_code IS NOT NULL GROUP BY stock_code, description
    QUALIFY row_number() OVER (
        PARTITION BY stock_code ORDER BY description = '', count(*) DESC, description) = 1
    """


BUILD_FACT_LINES = fact_lines_sql(VALID_LINES)

BUILD_DIM_PRODUCTO = products_sql(VALID_LINES)

BUILD_DIM_CLIENTE = f"""
SELECT customer_id, country AS pais, es_invitado
FROM ({VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY country IS NULL,
    fuente <> 'historico', fecha_utc, invoice_no, stock_code, quantity, country) = 1
"""

INCONSISTENT_DESCRIPTIONS = f"""
WITH deviant AS (
    SELECT stock_code, description, nombre_canonico, count(*) AS lineas
    FROM ({VALID_LINES}) JOIN ({BUILD_DIM_PRODUCTO}) USING (stock_code)
    WHERE description NOT IN ('', nombre_canonico) GROUP BY ALL
), spelled AS (
    -- DuckDB measures edit distance in bytes, so each character of a pair gets a one-byte stand-in.
    SELECT *, upper(description) AS one, upper(nombre_canonico) AS other,
        array_to_string(list_distinct(string_split(one || other, '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS stand_ins
    FROM deviant
)
SELECT stock_code, description, nombre_canonico, lineas,
    levenshtein(translate(one, letters, stand_ins), translate(other, letters, stand_ins))::INTEGER
        AS distancia,
    CASE WHEN distancia = 0 THEN 'mayusculas' WHEN distancia <= 3 THEN 'errata' ELSE 'distinta' END
        AS clase
FROM spelled
"""

# The two rejected-row queries, without their JSON payloads.
PRICE_REJECTS = f"""
SELECT fuente, invoice_no, stock_code, 'precio_unitario_no_positivo_en_venta' AS motivo
FROM ({DEDUP_CROSS_SOURCE}) WHERE tipo_linea = 'VENTA' AND unit_price <= 0
"""

EXTENDED_REJECTS = f"""
SELECT fuente, invoice_no, stock_code, quantity, unit_price, {EXTENDED_REASON} AS motivo
FROM ({DEDUP_CROSS_SOURCE}) WHERE motivo IS NOT NULL
"""


def _unique_value_or_null(column: str, *join_keys: str) -> str:
    join_condition = " AND ".join(f"good.{key} = bad.{key}" for key in join_keys)
    return f"(SELECT min({column}) FROM good WHERE {join_condition} HAVING count(DISTINCT {column}) = 1)"


_REPAIRED_LINES = f"""
WITH marked AS MATERIALIZED (SELECT *, {EXTENDED_REASON} AS motivo FROM ({DEDUP_CROSS_SOURCE})),
good AS (
    SELECT * REPLACE (nullif(description, '') AS description) FROM marked WHERE motivo IS NULL
), mended AS (
    SELECT * REPLACE (
        coalesce(fecha_utc, {_unique_value_or_null("fecha_utc", "fuente", "invoice_no")}) AS fecha_utc,
        coalesce(country, {_unique_value_or_null("country", "fuente", "invoice_no")}) AS country,
        coalesce(nullif(stock_code, ''), {_unique_value_or_null("stock_code", "description")}) AS stock_code)
    FROM marked AS bad WHERE motivo IS NOT NULL
)
SELECT * REPLACE (fecha_utc::DATE AS fecha_dia)
FROM mended ANTI JOIN good USING (invoice_no, stock_code, quantity, unit_price)
WHERE {EXTENDED_REASON} IS NULL
QUALIFY row_number() OVER (
    PARTITION BY invoice_no, stock_code, quantity, unit_price
    ORDER BY fuente, fecha_utc, customer_id, country, nullif(description, ''), motivo) = 1
"""

REPAIR_REJECTED_LINES = fact_lines_sql(_REPAIRED_LINES, "motivo")
