"""DuckDB reference queries that define the expected results of the warehouse operations.

Generated ids and load timestamps are nondeterministic, so the merge queries omit those columns.
"""

from tillhouse.cleaning.sql import (
    DEDUP_ORDER,
    BUILD_DIM_CLIENTE,
    BUILD_DIM_PRODUCTO,
    DELIVERED_LINES,
    EXTENDED_REASON,
    PRICE_REJECTS,
)
from tillhouse.functions.sql import REVENUE_TOTALS, month, total
from tillhouse.quality.sql import CLASSIFIED_BATCH

VIEW_SALES_DETAIL = """
SELECT transaccion_id, invoice_no, customer_id, es_invitado, fecha_utc, fecha_dia, fact.pais,
    stock_code, nombre, categoria, cantidad, precio_unitario, revenue_bruto, revenue_devolucion,
    revenue_neto, tipo_linea, fuente
FROM fact_transacciones AS fact
JOIN dim_producto USING (producto_id) JOIN dim_cliente USING (cliente_id)
"""


def build_monthly_revenue_sql(facts_sql: str) -> str:
    return f"""
    SELECT {month("fecha_utc")} AS mes, {REVENUE_TOTALS},
        count(DISTINCT invoice_no) AS cantidad_documentos, count(*) AS cantidad_lineas
    FROM ({facts_sql}) GROUP BY mes
    """


VIEW_MONTHLY_REVENUE = build_monthly_revenue_sql(VIEW_SALES_DETAIL)

READ_SALES_BY_PERIOD = f"""
WITH detail AS ({VIEW_SALES_DETAIL}),
newest AS (SELECT max(fecha_dia) AS day FROM fact_transacciones)
SELECT 'ultimos_45_dias' AS periodo, detail.* FROM detail, newest WHERE day - fecha_dia < 45
UNION ALL
SELECT 'mes_anterior', detail.* FROM detail, newest WHERE date_diff('month', fecha_utc, day) = 1
UNION ALL
SELECT 'mes_comparable', detail.* FROM detail, newest WHERE date_diff('month', fecha_utc, day) = 13
"""

WAREHOUSE_BOOTSTRAP = f"""
WITH stored(objeto, columnas, filas) AS (
    SELECT 'dim_producto', 7, count(*) FROM dim_producto
    UNION ALL SELECT 'dim_cliente', 6, count(*) FILTER (customer_id <> 'UNKNOWN') + 1
        FROM dim_cliente
    UNION ALL SELECT 'fact_transacciones', 16, count(*) FROM fact_transacciones
    UNION ALL SELECT 'log_rechazos', 7, count(*) FROM log_rechazos
    UNION ALL SELECT 'etl_auditoria', 12, count(*) FROM etl_auditoria
    UNION ALL SELECT 'vw_ventas_detalle', 17, count(*) FROM ({VIEW_SALES_DETAIL})
    UNION ALL SELECT 'vw_revenue_mensual', 6, count(*) FROM ({VIEW_MONTHLY_REVENUE})
)
SELECT 'existente' AS destino, * FROM stored
UNION ALL SELECT 'nuevo', objeto, columnas, (objeto = 'dim_cliente')::BIGINT FROM stored
"""


def build_upsert_sql(
    existing_sql: str,
    incoming_sql: str,
    key: str,
    updated_columns: str,
    preserved_columns: str = "",
) -> str:
    """Build a query that returns the result of an upsert.

    Matched rows take incoming values for ``updated_columns`` and keep existing values for
    ``preserved_columns``. Both are space-separated column lists.
    """
    columns = [
        f"if(new.{key} IS NULL, old.{c}, new.{c}) AS {c}"
        for c in updated_columns.split()
    ]
    columns += [
        f"if(old.{key} IS NULL, new.{c}, old.{c}) AS {c}"
        for c in preserved_columns.split()
    ]
    return f"""
    SELECT coalesce(old.{key}, new.{key}) AS {key},
        CASE WHEN old.{key} IS NULL THEN 'insertada' WHEN new.{key} IS NULL THEN 'intacta'
            ELSE 'actualizada' END AS accion,
        {", ".join(columns)}
    FROM ({existing_sql}) AS old FULL JOIN ({incoming_sql}) AS new ON old.{key} = new.{key}
    """


def build_product_upsert_sql(
    products_sql: str,
    updated_columns: str = "nombre categoria activo",
    preserved_columns: str = "",
) -> str:
    incoming_sql = f"""
    SELECT *, nombre_canonico AS nombre FROM ({products_sql}) WHERE length(stock_code) BETWEEN 1 AND 20
    """
    return build_upsert_sql(
        "FROM dim_producto",
        incoming_sql,
        "stock_code",
        updated_columns,
        preserved_columns,
    )


MERGED_PRODUCTS = build_product_upsert_sql(BUILD_DIM_PRODUCTO)

CURATED_PRODUCTS = build_product_upsert_sql(
    BUILD_DIM_PRODUCTO, "nombre", "categoria activo"
)

MERGED_CUSTOMERS = build_upsert_sql(
    "FROM dim_cliente", BUILD_DIM_CLIENTE, "customer_id", "pais es_invitado"
)

RESOLVE_FACT_IDS = """
SELECT natural_key, stock_code, customer_id, producto_id, cliente_id,
    producto_id IS NOT NULL AND cliente_id IS NOT NULL AS resuelta
FROM stg_transacciones
LEFT JOIN dim_producto USING (stock_code) LEFT JOIN dim_cliente USING (customer_id)
"""

ASSIGN_SURROGATE_IDS = """
SELECT natural_key,
    coalesce(fact.transaccion_id, (SELECT coalesce(max(transaccion_id), 0) FROM fact_transacciones)
        + row_number() OVER (PARTITION BY fact.transaccion_id ORDER BY natural_key))
        AS transaccion_id,
    fact.transaccion_id IS NULL AS es_nueva
FROM (SELECT DISTINCT natural_key FROM stg_transacciones)
LEFT JOIN fact_transacciones AS fact USING (natural_key)
"""

UPDATED_FACT_COLUMNS = (
    "cantidad precio_unitario revenue_bruto revenue_devolucion revenue_neto tipo_linea"
)
_IMMUTABLE_FACT_COLUMNS = (
    "invoice_no producto_id cliente_id fecha_utc fecha_dia pais fuente"
)

_LOADABLE_LINES = f"""
SELECT line.*, producto_id, cliente_id FROM ({CLASSIFIED_BATCH}) AS line
JOIN dim_producto USING (stock_code) JOIN dim_cliente USING (customer_id)
WHERE veredicto = 'cargable'
"""

MERGED_FACTS = build_upsert_sql(
    "FROM fact_transacciones",
    _LOADABLE_LINES,
    "natural_key",
    UPDATED_FACT_COLUMNS,
    _IMMUTABLE_FACT_COLUMNS,
)

INSERTED_OR_IGNORED_FACTS = f"""
SELECT * REPLACE (replace(accion, 'actualizada', 'ignorada') AS accion)
FROM ({build_upsert_sql("FROM fact_transacciones", _LOADABLE_LINES, "natural_key", "", f"{UPDATED_FACT_COLUMNS} {_IMMUTABLE_FACT_COLUMNS}")})
WHERE accion <> 'intacta'
"""

REPLACED_REJECTS = f"""
WITH fresh AS ({PRICE_REJECTS})
SELECT *, true AS es_nuevo FROM fresh
UNION ALL SELECT fuente, invoice_no, stock_code, motivo, false FROM log_rechazos
    WHERE fuente NOT IN (SELECT fuente FROM fresh)
"""

REJECT_HISTORY_BY_RUN = f"""
SELECT fecha_archivo AS fecha_ejecucion, fuente, {EXTENDED_REASON} AS motivo,
    count(*) AS rechazos, count(DISTINCT invoice_no) AS facturas
FROM (
    SELECT * FROM ({DELIVERED_LINES})
    QUALIFY row_number() OVER (
        PARTITION BY fecha_archivo, invoice_no, stock_code, quantity, unit_price
        ORDER BY {DEDUP_ORDER}) = 1
) WHERE motivo IS NOT NULL GROUP BY 1, 2, 3
"""

RETIRE_SUPERSEDED_LINES = """
SELECT daily.transaccion_id, daily.natural_key, daily.fecha_dia, daily.revenue_neto,
    min(history.transaccion_id) AS reemplazada_por
FROM fact_transacciones AS daily
JOIN fact_transacciones AS history USING (invoice_no, producto_id, cantidad, precio_unitario)
WHERE daily.fuente = 'transacciones_diarias' AND history.fuente = 'historico' GROUP BY ALL
"""

PUBLISH_FACT_BY_MONTH = f"""
SELECT fuente, {month("fecha_utc")} AS mes, count(*) AS lineas, min(fecha_utc) AS primera,
    max(fecha_utc) AS ultima, min(transaccion_id) AS id_min, max(transaccion_id) AS id_max,
    {total("revenue_neto")} AS revenue_neto
FROM fact_transacciones GROUP BY 1, 2
"""

_FACTS_WITH_KNOWN_DIMENSIONS = """
FROM facts SEMI JOIN dim_producto USING (producto_id) SEMI JOIN dim_cliente USING (cliente_id)
"""

REFRESH_MONTHLY_REVENUE = f"""
WITH facts AS ({MERGED_FACTS})
SELECT now.*, mes IN (SELECT {month("fecha_utc")} FROM facts WHERE accion <> 'intacta') AS afectado,
    (now.revenue_neto - coalesce(was.revenue_neto, 0))::DECIMAL(28, 2) AS cambio_neto
FROM ({build_monthly_revenue_sql(_FACTS_WITH_KNOWN_DIMENSIONS)}) AS now
LEFT JOIN ({VIEW_MONTHLY_REVENUE}) AS was USING (mes)
"""

CHANGED_FACTS = f"""
WITH merged AS MATERIALIZED ({MERGED_FACTS}),
doubled AS (
    SELECT invoice_no, producto_id, cantidad, precio_unitario, 'transacciones_diarias' AS fuente
    FROM merged WHERE fuente = 'historico'
), kept AS (
    SELECT * FROM merged
    ANTI JOIN doubled USING (invoice_no, producto_id, cantidad, precio_unitario, fuente)
)
SELECT natural_key,
    {", ".join(f"coalesce(now.{c}, was.{c}) AS {c}" for c in f"{UPDATED_FACT_COLUMNS} {_IMMUTABLE_FACT_COLUMNS}".split())},
    CASE WHEN was.fuente IS NULL THEN 'alta'
        WHEN now.fuente IS NULL THEN 'baja' ELSE 'correccion' END AS cambio,
    (coalesce(now.revenue_neto, 0)::DECIMAL(27, 2) - coalesce(was.revenue_neto, 0)) AS cambio_neto
FROM fact_transacciones AS was FULL JOIN kept AS now USING (natural_key)
WHERE {" OR ".join(f"was.{name} IS DISTINCT FROM now.{name}" for name in UPDATED_FACT_COLUMNS.split())}
"""
