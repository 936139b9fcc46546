"""DuckDB reference queries that define the expected output of the jobs."""

from tillhouse.cleaning.sql import (
    BUILD_DIM_CLIENTE,
    BUILD_DIM_PRODUCTO,
    BUILD_FACT_LINES,
    CLEAN_LINES,
    DEDUP_CROSS_SOURCE,
    EXTENDED_REJECTS,
    PRICE_REJECTS,
    VALID_LINES,
    fact_lines_sql,
    products_sql,
)
from tillhouse.functions.sql import ratio, total
from tillhouse.quality.sql import VIOLATES_ROW_RULE
from tillhouse.sources.sql import RAW_ROWS
from tillhouse.warehouse.sql import (
    UPDATED_FACT_COLUMNS,
    VIEW_SALES_DETAIL,
    build_upsert_sql,
    build_monthly_revenue_sql,
    build_product_upsert_sql,
)


def _count(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


TRANSFORM_TO_STAGING = f"""
SELECT {_count(RAW_ROWS)} AS filas_leidas,
    (SELECT coalesce(sum(copias - 1), 0)::BIGINT FROM ({DEDUP_CROSS_SOURCE})) AS filas_duplicadas,
    {_count(VALID_LINES)} AS filas_validas, {_count(PRICE_REJECTS)} AS filas_rechazadas,
    {_count(BUILD_DIM_PRODUCTO)} AS productos, {_count(BUILD_DIM_CLIENTE)} AS clientes
"""

QUALITY_GATE = f"""
SELECT if(ventas_precio_invalido + claves_duplicadas + fechas_nulas + codigos_vacios > 0,
        'ERROR', 'OK') AS estado, *,
    coalesce({ratio("filas_rechazadas", "filas_validadas + filas_rechazadas", 5, 4)},
        0)::DECIMAL(5, 4) AS tasa_rechazo,
    filas_rechazadas * 10 > filas_validadas + filas_rechazadas AS advertencia
FROM (
    SELECT count(*) AS filas_validadas, {_count(PRICE_REJECTS)} AS filas_rechazadas,
        count(*) FILTER (tipo_linea = 'VENTA' AND precio_unitario <= 0) AS ventas_precio_invalido,
        count(*) - count(DISTINCT natural_key) AS claves_duplicadas,
        count(*) - count(fecha_utc) AS fechas_nulas,
        count(*) - count(nullif(stock_code, '')) AS codigos_vacios
    FROM ({BUILD_FACT_LINES})
)
"""

ETL_STRICT_RUN = f"""
WITH lines AS (
    SELECT *, natural_key IN (SELECT natural_key FROM fact_transacciones) AS known
    FROM ({BUILD_FACT_LINES})
), outcome AS (
    SELECT CASE WHEN estado = 'ERROR' THEN 'calidad'
        WHEN EXISTS (FROM lines WHERE {VIOLATES_ROW_RULE}) THEN 'carga' END AS etapa_fallida,
        filas_validadas, filas_rechazadas
    FROM ({QUALITY_GATE})
), loaded AS (SELECT lines.* FROM lines, outcome WHERE etapa_fallida IS NULL)
SELECT if(etapa_fallida IS NULL, 'OK', 'ERROR') AS estado, etapa_fallida,
    {_count(RAW_ROWS)} AS filas_leidas, filas_validadas AS filas_validas, filas_rechazadas,
    {_count("FROM loaded WHERE NOT known")} AS filas_insertadas,
    {_count("FROM loaded WHERE known")} AS filas_actualizadas,
    {_count("FROM fact_transacciones")} + {_count("FROM loaded WHERE NOT known")} AS hechos_final
FROM outcome
"""

_STORED_LINES = """
SELECT fact.*, stock_code, customer_id FROM fact_transacciones AS fact
LEFT JOIN dim_producto USING (producto_id) LEFT JOIN dim_cliente USING (cliente_id)
"""
_IMMUTABLE_COLUMNS = "invoice_no stock_code customer_id fecha_utc fecha_dia pais fuente"

# Warehouse state after a run with the extended rules, using business keys instead of surrogate IDs.
_POST_RUN_CTES = f"""
WITH lines AS MATERIALIZED ({CLEAN_LINES}),
rejects AS MATERIALIZED ({EXTENDED_REJECTS}),
facts AS ({build_upsert_sql(_STORED_LINES, fact_lines_sql("FROM lines"), "natural_key", UPDATED_FACT_COLUMNS, _IMMUTABLE_COLUMNS)}),
products AS ({build_product_upsert_sql(products_sql("FROM lines"))}),
buyers AS (SELECT DISTINCT customer_id, es_invitado FROM lines),
customers AS ({build_upsert_sql("FROM dim_cliente", "FROM buyers", "customer_id", "es_invitado")}),
sizes AS (
    SELECT {_count("FROM products")} AS productos, {_count("FROM customers")} AS clientes,
        count(*) AS hechos,
        {_count("FROM rejects")} + {_count("FROM log_rechazos ANTI JOIN rejects USING (fuente)")}
            AS rechazos,
        {total("revenue_neto")} AS revenue_neto
    FROM facts
)
"""

LOADED_DETAIL = f"""
{_POST_RUN_CTES}
SELECT facts.*, nombre, categoria, es_invitado
FROM facts JOIN products USING (stock_code) JOIN customers USING (customer_id)
"""

ETL_DAILY_RUN = build_monthly_revenue_sql(LOADED_DETAIL)

ETL_RERUN_IDEMPOTENT = f"""
{_POST_RUN_CTES}, runs(corrida, inserted) AS (
    SELECT 1, count(*) FROM facts WHERE accion = 'insertada' UNION ALL SELECT 2, 0
)
SELECT corrida, {_count(RAW_ROWS)} AS filas_leidas, {_count("FROM lines")} AS filas_validas,
    inserted AS filas_insertadas, {_count("FROM lines")} - inserted AS filas_actualizadas,
    {_count("FROM rejects")} AS filas_rechazadas, 'OK' AS estado, sizes.*
FROM runs, sizes
"""

ETL_TASK_BY_TASK = f"""
{_POST_RUN_CTES},
counted AS (SELECT {_count("FROM lines")} AS kept, {_count("FROM rejects")} AS refused),
tasks AS (
    SELECT 0 AS orden, 'preparar' AS tarea
    UNION ALL BY NAME
    SELECT 1 AS orden, 'extraer_diario' AS tarea, count(*) AS filas_leidas FROM raw_diario
    UNION ALL BY NAME
    SELECT 2 AS orden, 'extraer_historico' AS tarea, count(*) AS filas_leidas
    FROM ({RAW_ROWS}) WHERE fuente = 'historico'
    UNION ALL BY NAME
    SELECT 3 AS orden, 'transformar' AS tarea, {_count(RAW_ROWS)} AS filas_leidas,
        kept AS filas_validas, refused AS filas_rechazadas FROM counted
    UNION ALL BY NAME
    SELECT 4 AS orden, 'validar' AS tarea, kept AS filas_validas,
        coalesce({ratio("refused", "kept + refused", 5, 4)}, 0)::DECIMAL(5, 4) AS tasa_rechazo
    FROM counted
    UNION ALL BY NAME
    SELECT 5 AS orden, 'cargar' AS tarea, {_count("FROM rejects")} AS filas_rechazadas,
        count(*) FILTER (accion = 'insertada') AS filas_insertadas,
        count(*) FILTER (accion = 'actualizada') AS filas_actualizadas FROM facts
), shown(loaded, lineas_vista, neto_vista) AS (
    SELECT false, count(*), {total("revenue_neto")} FROM ({VIEW_SALES_DETAIL})
    UNION ALL SELECT true, count(*), {total("revenue_neto")}
    FROM facts JOIN products USING (stock_code) JOIN customers USING (customer_id)
)
SELECT tasks.*, lineas_vista, neto_vista FROM tasks JOIN shown ON loaded = (tarea = 'cargar')
"""

ETL_RESTART_AFTER_FAILURE = f"""
{_POST_RUN_CTES}, stored AS (
    SELECT {_count("FROM dim_producto")} AS productos, {_count("FROM dim_cliente")} AS clientes,
        count(*) AS hechos, {_count("FROM log_rechazos")} AS rechazos,
        {_count("FROM etl_auditoria WHERE estado = 'OK'")} AS corridas_ok,
        {total("revenue_neto")} AS revenue_neto
    FROM fact_transacciones
)
SELECT 'antes' AS momento, * FROM stored
UNION ALL BY NAME
SELECT 'tras_fallo' AS momento, sizes.productos, sizes.clientes,
    stored.* EXCLUDE (productos, clientes) FROM stored, sizes
UNION ALL BY NAME
SELECT 'tras_reinicio' AS momento, sizes.*, corridas_ok + 1 AS corridas_ok FROM stored, sizes
"""

# Historical rows take precedence in deduplication, so the daily export does not affect them.
BACKFILLED_DETAIL = f"""
WITH lines AS MATERIALIZED (SELECT * FROM ({VALID_LINES}) WHERE fuente = 'historico'),
facts AS MATERIALIZED ({fact_lines_sql("FROM lines")})
SELECT facts.*, nombre_canonico AS nombre, categoria, customer_id = 'UNKNOWN' AS es_invitado
FROM facts JOIN ({products_sql("FROM lines")}) USING (stock_code)
WHERE NOT EXISTS (FROM facts WHERE {VIOLATES_ROW_RULE})
    AND (SELECT count(*) = count(DISTINCT natural_key) FROM facts)
"""
