"""DuckDB reference SQL defining the expected results of the data quality queries."""

from tillhouse.cleaning.sql import (
    AMOUNT,
    DEDUP_ORDER,
    BUILD_DIM_CLIENTE,
    BUILD_DIM_PRODUCTO,
    BUILD_FACT_LINES,
    DELIVERED_LINES,
    EXTENDED_REASON,
    NORMALIZE_LINES,
    PRICE_REJECTS,
)
from tillhouse.functions.sql import (
    parse_export_time,
    month,
    quantity,
    ratio,
    total,
    trimmed,
)
from tillhouse.tables import (
    STAGED_CUSTOMERS,
    STAGED_LINES,
    STAGED_PRODUCTS,
    STAGED_REJECTS,
    WAREHOUSE_TABLES,
)

_ROW_RULES = {
    **{f"nulo:{name}": f"{name} IS NULL" for name in STAGED_LINES.columns},
    "largo:invoice_no": "length(invoice_no) > 50",
    "largo:stock_code": "length(stock_code) > 20",
    "largo:customer_id": "length(customer_id) > 50",
    "largo:pais": "length(pais) > 100",
    "largo:fuente": "length(fuente) > 50",
    "codigo_vacio": "stock_code = ''",
    "tipo_invalido": "tipo_linea NOT IN ('VENTA', 'DEVOLUCION', 'AJUSTE')",
    "precio_negativo": "precio_unitario < 0",
    "venta_sin_precio": "tipo_linea = 'VENTA' AND precio_unitario <= 0",
}
_FOREIGN_KEY_RULES = {
    "producto_desconocido": (
        "stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM dim_producto)"
    ),
    "cliente_desconocido": (
        "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_cliente)"
    ),
}

VIOLATES_ROW_RULE = " OR ".join(f"({rule})" for rule in _ROW_RULES.values())


def _count_violations(table: str, rules: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{rule_name}' AS regla, count(*) AS violaciones FROM {table} WHERE {rule}"
        for rule_name, rule in rules.items()
    )


def _count_duplicates(table: str, key: str, rule_name: str) -> str:
    return f"SELECT '{rule_name}', count(*) - count(DISTINCT {key}) FROM {table}"


CHECK_BATCH_CONSTRAINTS = f"""
{_count_violations("stg_transacciones", _ROW_RULES | _FOREIGN_KEY_RULES)}
UNION ALL {_count_duplicates("stg_transacciones", "natural_key", "clave_duplicada")}
"""

CLASSIFIED_BATCH = f"""
SELECT *, CASE
    WHEN {VIOLATES_ROW_RULE} THEN 'restriccion'
    WHEN {" OR ".join(_FOREIGN_KEY_RULES.values())} THEN 'sin_dimension'
    WHEN count(*) OVER (PARTITION BY natural_key) > 1 THEN 'clave_en_conflicto'
    ELSE 'cargable' END AS veredicto
FROM (SELECT *, count(*) AS copias FROM stg_transacciones GROUP BY ALL)
"""

QUARANTINE_BATCH = (
    f"SELECT natural_key, pais, veredicto, copias FROM ({CLASSIFIED_BATCH})"
)

_FACT_RULES = {
    "hecho_sin_producto": "producto_id NOT IN (SELECT producto_id FROM dim_producto)",
    "hecho_sin_cliente": "cliente_id NOT IN (SELECT cliente_id FROM dim_cliente)",
    "precio_negativo": "precio_unitario < 0",
    "tipo_incoherente": "tipo_linea <> ['DEVOLUCION', 'AJUSTE', 'VENTA'][sign(cantidad) + 2]",
    "importe_incoherente": "revenue_neto <> round(cantidad * precio_unitario::DECIMAL(28, 4), 2)",
    "neto_incoherente": "revenue_neto <> revenue_bruto - revenue_devolucion",
}
_UNUSED_PRODUCT = "producto_id NOT IN (SELECT producto_id FROM fact_transacciones)"
_UNUSED_CUSTOMER = "cliente_id NOT IN (SELECT cliente_id FROM fact_transacciones)"
_UNKNOWN_STATE = "estado NOT IN ('INICIADO', 'OK', 'ERROR')"

CHECK_WAREHOUSE_INTEGRITY = f"""
{_count_violations("fact_transacciones", _FACT_RULES)}
UNION ALL {_count_violations("dim_producto", {"producto_sin_hechos": _UNUSED_PRODUCT})}
UNION ALL {_count_violations("dim_cliente", {"cliente_sin_hechos": _UNUSED_CUSTOMER})}
UNION ALL {_count_violations("etl_auditoria", {"estado_invalido": _UNKNOWN_STATE})}
UNION ALL {_count_duplicates("fact_transacciones", "natural_key", "natural_key_duplicada")}
UNION ALL {_count_duplicates("dim_producto", "stock_code", "stock_code_duplicado")}
UNION ALL {_count_duplicates("dim_cliente", "customer_id", "customer_id_duplicado")}
"""

RECONCILE_SOURCES = f"""
WITH sides AS (
    SELECT invoice_no, stock_code, quantity, fuente, min(fecha_utc) AS earliest,
        list_sort(list(DISTINCT unit_price)) AS prices,
        list_sort(list(DISTINCT customer_id)) AS customers,
        list_sort(list(DISTINCT fecha_utc)) AS times
    FROM ({NORMALIZE_LINES}) GROUP BY ALL
), items AS (
    SELECT {month("min(earliest)")} AS mes, if(count(*) = 2, 'ambas', min(fuente)) AS found_in,
        count(DISTINCT prices) > 1 AS price_differs,
        count(DISTINCT customers) > 1 AS customer_differs,
        count(DISTINCT times) > 1 AS time_differs
    FROM sides GROUP BY invoice_no, stock_code, quantity
)
SELECT mes, count(*) FILTER (found_in = 'historico') AS solo_historico,
    count(*) FILTER (found_in = 'transacciones_diarias') AS solo_diario,
    count(*) FILTER (found_in = 'ambas') AS en_ambas,
    count(*) FILTER (price_differs) AS precio_distinto,
    count(*) FILTER (customer_differs) AS cliente_distinto,
    count(*) FILTER (time_differs) AS fecha_distinta
FROM items GROUP BY mes
"""

LATE_ARRIVALS = f"""
SELECT fecha_dia, count(*) AS lineas, count(*) FILTER (delay <= 1) AS a_tiempo,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS hasta_7_dias,
    count(*) FILTER (delay > 7) AS mas_de_7_dias, max(delay)::INTEGER AS retraso_max,
    count(*) FILTER (files > 1) AS reenviadas
FROM (
    SELECT invoice_no, stock_code, customer_id, fecha_utc, quantity, unit_price, fecha_dia,
        min(fecha_archivo - fecha_dia) AS delay, count(DISTINCT fecha_archivo) AS files
    FROM ({DELIVERED_LINES}) WHERE fecha_utc IS NOT NULL GROUP BY ALL
) GROUP BY fecha_dia
"""

_VALUE_COLUMNS = "(cantidad, precio_unitario, revenue_bruto, revenue_devolucion, revenue_neto, tipo_linea)"

RECONCILE_WAREHOUSE = f"""
SELECT if(line.natural_key IS NULL, fact.fecha_dia, line.fecha_dia) AS fecha_dia,
    count(*) FILTER (fact.natural_key IS NULL) AS solo_export,
    count(*) FILTER (line.natural_key IS NULL) AS solo_almacen,
    count(*) FILTER (line.spelled = fact.spelled) AS iguales,
    count(*) FILTER (line.spelled <> fact.spelled) AS distintas,
    ({total("line.revenue_neto")}
        - {total("if(line.natural_key IS NULL, 0, fact.revenue_neto)")})::DECIMAL(28, 2)
        AS cambio_neto
FROM (SELECT *, {_VALUE_COLUMNS}::VARCHAR AS spelled FROM ({BUILD_FACT_LINES})) AS line
FULL JOIN (SELECT *, {_VALUE_COLUMNS}::VARCHAR AS spelled FROM fact_transacciones) AS fact
    ON line.natural_key = fact.natural_key
GROUP BY 1
"""

_REJECT_RATE = ratio(
    "filas_rechazadas::BIGINT", "filas_validas::BIGINT + filas_rechazadas", 18, 4
)

AUDIT_RUN_HEALTH = f"""
WITH attempts AS (SELECT *, fecha_inicio::DATE AS dia FROM etl_auditoria),
calendar AS (
    SELECT proceso, unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY))::DATE AS dia
    FROM attempts GROUP BY proceso
), last_attempts AS (
    SELECT *, count(*) OVER day AS tried, count(*) FILTER (estado = 'ERROR') OVER day AS failed,
        coalesce({_REJECT_RATE}, 0)
            AS rate
    FROM attempts WINDOW day AS (PARTITION BY proceso, dia)
    QUALIFY row_number() OVER (day ORDER BY fecha_inicio DESC, auditoria_id DESC) = 1
)
SELECT proceso, dia, coalesce(tried, 0) AS intentos, coalesce(failed, 0) AS errores,
    coalesce(estado, 'SIN_CORRIDA') AS estado_final, filas_insertadas::BIGINT AS filas_insertadas,
    rate::DECIMAL(18, 4) AS tasa_rechazo,
    (dia - (SELECT max(good.dia) FROM attempts AS good WHERE good.estado = 'OK'
        AND good.proceso = calendar.proceso AND good.dia <= calendar.dia))::INTEGER AS dias_sin_ok
FROM calendar LEFT JOIN last_attempts USING (proceso, dia)
"""


def _payload_string(key: str) -> str:
    path = f"'$.{key}'"
    return f"if(json_type(payload_original, {path}) = 'VARCHAR', payload_original ->> {path}, NULL)"


REJECT_PAYLOAD_REPORT = f"""
SELECT fuente, motivo, {_payload_string("country")} AS pais, count(*) AS rechazos,
    coalesce(sum({quantity(_payload_string("quantity"))}), 0)::BIGINT AS unidades,
    rechazos - count({quantity(_payload_string("quantity"))}) AS sin_cantidad,
    count(*) FILTER ({_payload_string("customer_id")} = 'UNKNOWN') AS invitados,
    max(fecha_carga) AS ultima_carga
FROM log_rechazos GROUP BY 1, 2, 3
"""

_WALL_TIME = (
    rf"regexp_extract({_payload_string('fecha_utc')}, '^(\d+-[-\d :]+\d)\+00:00$', 1)"
)

REJECTED_SALES_VALUE = f"""
WITH unpriced AS (
    SELECT rechazo_id, stock_code, {parse_export_time(_WALL_TIME)} AS fecha_utc,
        {quantity(_payload_string("quantity"))} AS cantidad
    FROM log_rechazos WHERE motivo = 'precio_unitario_no_positivo_en_venta'
), priced AS (
    SELECT *, (
        SELECT precio_unitario FROM fact_transacciones AS sale JOIN dim_producto USING (producto_id)
        WHERE dim_producto.stock_code = unpriced.stock_code AND tipo_linea = 'VENTA'
            AND precio_unitario > 0 AND sale.fecha_utc <= unpriced.fecha_utc
        ORDER BY sale.fecha_utc DESC, transaccion_id DESC LIMIT 1) AS precio_referencia
    FROM unpriced
)
SELECT *, round(cantidad * precio_referencia::DECIMAL(28, 4), 2)::DECIMAL(28, 2) AS valor_estimado
FROM priced
"""

MISSING_INVOICES = f"""
WITH numbers AS (
    SELECT DISTINCT fuente,
        try_cast(regexp_extract({trimmed("invoice_no")}, '^[A-Z]?([0-9]{{1,18}})$', 1) AS BIGINT)
            AS number
    FROM ({NORMALIZE_LINES})
), gaps AS (
    SELECT fuente, number + 1 AS desde,
        lead(number) OVER (PARTITION BY fuente ORDER BY number) - 1 AS hasta
    FROM numbers QUALIFY hasta >= desde
)
SELECT gaps.fuente, desde, hasta, hasta - desde + 1 AS faltantes, count(number) AS en_otra_fuente
FROM gaps LEFT JOIN numbers ON number BETWEEN desde AND hasta GROUP BY 1, 2, 3
"""

DELIVERY_VOLUME_ALERTS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(fecha_archivo), max(fecha_archivo), INTERVAL 1 DAY))::DATE
        AS day
    FROM raw_diario
), days AS (
    SELECT day, count(fecha_archivo) AS filas
    FROM calendar LEFT JOIN raw_diario ON fecha_archivo = day GROUP BY day
), compared AS (
    SELECT days.day AS fecha_archivo, days.filas,
        if(count(earlier.day) >= 4, quantile_disc(earlier.filas, 0.5), NULL) AS filas_habituales,
        list_sort(list(earlier.filas))[-2] - min(earlier.filas) AS spread
    FROM days LEFT JOIN days AS earlier ON days.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (spread), CASE WHEN filas = 0 AND filas_habituales > 0 THEN 'sin_archivo'
    WHEN abs(filas - filas_habituales) <= spread THEN NULL
    WHEN filas * 2 < filas_habituales THEN 'bajo'
    WHEN filas > filas_habituales * 2 THEN 'alto' END AS alerta
FROM compared
"""

EXPORT_CONTROL_TOTALS = f"""
WITH placed AS (
    SELECT fuente, {month("fecha_utc")} AS mes, {AMOUNT} AS amount, CASE
        WHEN row_number() OVER line = 1 THEN if({EXTENDED_REASON} IS NULL, 'cargada', 'rechazada')
        WHEN first(fuente) OVER line <> fuente THEN 'otra_fuente'
        WHEN first(customer_id) OVER line = customer_id
            AND first(fecha_utc) OVER line IS NOT DISTINCT FROM fecha_utc THEN 'repetida'
        ELSE 'absorbida' END AS destino
    FROM ({NORMALIZE_LINES})
    WINDOW line AS (
        PARTITION BY invoice_no, stock_code, quantity, unit_price ORDER BY {DEDUP_ORDER})
)
SELECT fuente, mes, destino, count(*) AS filas, count(*) - count(amount) AS sin_importe,
    {total("amount")} AS importe
FROM placed GROUP BY ALL
"""

_CHECKED_TABLES = (
    *(
        ("almacen", table.name, f"FROM {table.name}", table)
        for table in WAREHOUSE_TABLES
    ),
    ("staging", "dim_producto", BUILD_DIM_PRODUCTO, STAGED_PRODUCTS),
    ("staging", "dim_cliente", BUILD_DIM_CLIENTE, STAGED_CUSTOMERS),
    (
        "staging",
        "log_rechazos",
        f"SELECT *, '' AS payload_original FROM ({PRICE_REJECTS})",
        STAGED_REJECTS,
    ),
)
_CELLS = " UNION ALL ".join(
    f"""SELECT '{origin}' AS origen, '{name}' AS tabla, columna, fila, fila ->> columna AS valor
    FROM unnest({table.columns}) AS names(columna)
    LEFT JOIN (SELECT to_json(checked) AS fila FROM ({query}) AS checked) ON true"""
    for origin, name, query, table in _CHECKED_TABLES
)

CHECK_TABLE_CONSTRAINTS = f"""
WITH ruled AS (
    SELECT *, NOT (columna LIKE 'nombre%' OR tabla || '.' || columna IN (
            'dim_cliente.pais', 'log_rechazos.invoice_no', 'log_rechazos.stock_code',
            'etl_auditoria.fuente', 'etl_auditoria.fecha_fin', 'etl_auditoria.mensaje'
        )) AS obligatoria,
        CASE WHEN columna IN ('tipo_linea', 'estado') THEN 20
            WHEN columna = 'stock_code' THEN if(tabla = 'dim_producto', 20, 50)
            WHEN columna IN ('categoria', 'customer_id', 'invoice_no', 'fuente') THEN 50
            WHEN columna IN ('pais', 'proceso') THEN 100 END AS limite
    FROM ({_CELLS})
)
SELECT origen, tabla, columna, obligatoria, limite, count(fila) AS filas,
    count(fila) - count(valor) AS nulos, max(length(valor)) FILTER (limite > 0)::INT AS largo_max,
    count(fila) FILTER (obligatoria AND valor IS NULL OR length(valor) > limite) AS violaciones
FROM ruled GROUP BY ALL
"""
