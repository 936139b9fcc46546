"""DuckDB reference SQL for the results that the analytics queries must return or approximate."""

from tillhouse.functions.sql import REVENUE_TOTALS, month, percentage, ratio, total

IDENTIFIED_FACTS = """
SELECT fact.*, customer_id FROM fact_transacciones AS fact JOIN dim_cliente USING (cliente_id)
WHERE NOT es_invitado
"""
IDENTIFIED_SALES = f"{IDENTIFIED_FACTS} AND tipo_linea = 'VENTA'"
LAST_DAY = "(SELECT max(fecha_dia) FROM fact_transacciones)"

_FACT_PRODUCT_JOIN = "fact_transacciones JOIN dim_producto USING (producto_id)"
_CALENDAR = """
SELECT unnest(generate_series(min(fecha_dia), max(fecha_dia), INTERVAL 1 DAY))::DATE AS fecha_dia
FROM fact_transacciones
"""

INVOICE_METRICS = f"""
SELECT fuente, invoice_no, min(fecha_utc) AS fecha_utc,
    first(cliente_id ORDER BY fecha_utc, transaccion_id) AS cliente_id,
    first(pais ORDER BY fecha_utc, transaccion_id) AS pais, count(*) AS lineas,
    count(DISTINCT producto_id) AS productos, sum(cantidad)::BIGINT AS unidades, {REVENUE_TOTALS}
FROM fact_transacciones GROUP BY fuente, invoice_no
"""

REVENUE_CUBE = f"""
SELECT grouping(mes, pais, categoria)::INTEGER AS nivel, mes, pais, categoria, {REVENUE_TOTALS},
    count(DISTINCT invoice_no) AS facturas, count(*) AS lineas
FROM (SELECT *, {month("fecha_utc")} AS mes FROM {_FACT_PRODUCT_JOIN})
GROUP BY CUBE (mes, pais, categoria) HAVING lineas > 0
"""

DAILY_REVENUE_TREND = f"""
WITH days AS (
    SELECT pais, fecha_dia, {total("revenue_neto")} AS revenue_neto
    FROM ({_CALENDAR}) JOIN (SELECT DISTINCT pais FROM fact_transacciones) ON true
    LEFT JOIN fact_transacciones USING (pais, fecha_dia) GROUP BY ALL
)
SELECT days.*,
    sum(days.revenue_neto) OVER (PARTITION BY days.pais ORDER BY days.fecha_dia
        RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2) AS neto_7_dias,
    sum(days.revenue_neto) OVER (PARTITION BY days.pais, year(days.fecha_dia)
        ORDER BY days.fecha_dia)::DECIMAL(28, 2) AS neto_acumulado,
    past.revenue_neto AS neto_hace_364_dias
FROM days LEFT JOIN days AS past ON past.pais = days.pais AND past.fecha_dia = days.fecha_dia - 364
"""

TOP_PRODUCTS_BY_MARKET = f"""
WITH ranked AS (
    SELECT mes, pais,
        row_number() OVER (PARTITION BY mes, pais ORDER BY net DESC, stock_code)::INTEGER
            AS posicion,
        stock_code, net AS revenue_neto
    FROM (
        SELECT {month("fecha_utc")} AS mes, pais, stock_code, {total("revenue_neto")} AS net
        FROM {_FACT_PRODUCT_JOIN} GROUP BY ALL
    )
)
SELECT ranked.*, past.posicion AS posicion_anterior
FROM ranked LEFT JOIN ranked AS past ON past.mes + INTERVAL 1 MONTH = ranked.mes
    AND past.pais = ranked.pais AND past.stock_code = ranked.stock_code
WHERE ranked.posicion <= 10
"""

PRODUCT_ABC = f"""
SELECT *, CASE WHEN (acumulado - revenue_bruto) * 100 < max(acumulado) OVER () * 80 THEN 'A'
    WHEN (acumulado - revenue_bruto) * 100 < max(acumulado) OVER () * 95 THEN 'B' ELSE 'C' END
    AS clase
FROM (
    SELECT stock_code, row_number() OVER ranking AS posicion, gross AS revenue_bruto,
        sum(gross) OVER ranking::DECIMAL(28, 2) AS acumulado
    FROM (SELECT stock_code, {total("revenue_bruto")} AS gross FROM {_FACT_PRODUCT_JOIN} GROUP BY ALL)
    WHERE gross > 0 WINDOW ranking AS (ORDER BY gross DESC, stock_code)
)
"""

PRICE_OUTLIERS = """
SELECT transaccion_id, producto_id, precio_unitario,
    quantile_disc(precio_unitario, 0.5) OVER product AS precio_mediano,
    CASE WHEN precio_unitario >= precio_mediano::DECIMAL(28, 4) * 5 THEN 'alto'
        WHEN precio_unitario::DECIMAL(28, 4) * 5 <= precio_mediano THEN 'bajo' END AS sentido
FROM fact_transacciones WHERE tipo_linea = 'VENTA' AND precio_unitario > 0
WINDOW product AS (PARTITION BY producto_id)
QUALIFY count(*) OVER product >= 5 AND sentido IS NOT NULL
"""


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_RFM = f"""
SELECT *, {_quintile_score("recencia DESC")} AS puntaje_r, {_quintile_score("frecuencia")} AS puntaje_f,
    {_quintile_score("valor")} AS puntaje_m
FROM (
    SELECT customer_id,
        ({LAST_DAY} - max(fecha_dia) FILTER (tipo_linea = 'VENTA'))::INTEGER AS recencia,
        count(DISTINCT invoice_no) FILTER (tipo_linea = 'VENTA') AS frecuencia,
        {total("revenue_neto")} AS valor
    FROM ({IDENTIFIED_FACTS}) GROUP BY customer_id HAVING frecuencia > 0
)
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT *, {month("min(fecha_utc) OVER (PARTITION BY customer_id)")} AS cohorte
    FROM ({IDENTIFIED_SALES})
), sizes AS (SELECT cohorte, count(DISTINCT customer_id) AS tamano FROM sales GROUP BY cohorte)
SELECT cohorte, date_diff('month', cohorte, {month("fecha_utc")})::INTEGER AS meses,
    count(DISTINCT customer_id) AS clientes, tamano,
    {percentage("clientes", "tamano")} AS retencion_pct, {total("revenue_bruto")} AS revenue_bruto
FROM sales JOIN sizes USING (cohorte) GROUP BY cohorte, meses, tamano
"""

CUSTOMER_COUNTRY_HISTORY = f"""
WITH days AS (
    SELECT customer_id, fecha_dia AS desde, last(pais ORDER BY fecha_utc, transaccion_id) AS pais
    FROM ({IDENTIFIED_FACTS}) GROUP BY ALL
), moves AS (
    FROM days QUALIFY pais IS DISTINCT FROM lag(pais) OVER (PARTITION BY customer_id ORDER BY desde)
)
SELECT customer_id, row_number() OVER life::INTEGER AS version, pais, desde,
    lead(desde) OVER life AS hasta, hasta IS NULL AS vigente
FROM moves WINDOW life AS (PARTITION BY customer_id ORDER BY desde)
"""

MATCH_RETURNS_TO_SALES = f"""
SELECT back.transaccion_id AS devolucion_id, sale.transaccion_id AS venta_id,
    sale.invoice_no AS factura_venta, (back.fecha_dia - sale.fecha_dia)::INTEGER AS dias,
    (back.precio_unitario - sale.precio_unitario)::DECIMAL(18, 4) AS diferencia_precio
FROM ({IDENTIFIED_FACTS} AND tipo_linea = 'DEVOLUCION') AS back
LEFT JOIN ({IDENTIFIED_SALES}) AS sale ON sale.cliente_id = back.cliente_id
    AND sale.producto_id = back.producto_id AND sale.fecha_utc <= back.fecha_utc
QUALIFY row_number() OVER (
    PARTITION BY devolucion_id ORDER BY sale.fecha_utc DESC, venta_id DESC) = 1
"""

EXCESS_RETURNS = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT transaccion_id, cliente_id, producto_id, abs(cantidad::BIGINT) AS units,
        tipo_linea = 'VENTA' AS sold,
        row_number() OVER (PARTITION BY cliente_id, producto_id
            ORDER BY fecha_utc, NOT sold, transaccion_id) AS step
    FROM ({IDENTIFIED_FACTS}) WHERE tipo_linea IN ('VENTA', 'DEVOLUCION')
), holdings(cliente_id, producto_id, step, held) AS (
    SELECT cliente_id, producto_id, step, 0::BIGINT FROM moves WHERE step = 1
    UNION ALL
    SELECT cliente_id, producto_id, step + 1, greatest(held + if(sold, units, -units), 0)
    FROM holdings JOIN moves USING (cliente_id, producto_id, step)
)
SELECT transaccion_id, cliente_id, producto_id, held AS unidades_en_poder,
    units AS unidades_devueltas, units - held AS exceso
FROM moves JOIN holdings USING (cliente_id, producto_id, step) WHERE NOT sold AND units > held
"""

_BASKETS = """
WITH contents AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY fuente, invoice_no) AS basket, stock_code AS code
    FROM fact_transacciones LEFT JOIN dim_producto USING (producto_id) WHERE tipo_linea = 'VENTA'
), everything AS (SELECT count(DISTINCT basket) AS baskets FROM contents)
"""

BASKET_PAIRS = f"""
{_BASKETS}, counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS baskets FROM contents)
SELECT a.code AS codigo_a, b.code AS codigo_b, count(*) AS cestas,
    a.baskets AS cestas_a, b.baskets AS cestas_b,
    count(*) * (FROM everything) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.code < b.code
GROUP BY a.code, b.code, a.baskets, b.baskets HAVING cestas >= 5
"""


def _extend_itemsets(itemsets_cte: str) -> str:
    return f"""
    SELECT basket, list_append(codes, code) AS grown FROM {itemsets_cte} JOIN contents USING (basket)
    WHERE code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY grown)
        >= (SELECT least(greatest(ceil(baskets / 2000), 5), 50) FROM everything)
    """


FREQUENT_BUNDLES = f"""
{_BASKETS}, singles(basket, codes) AS (SELECT basket, [code] FROM contents),
pairs(basket, codes) AS ({_extend_itemsets("singles")}),
triples(basket, codes) AS MATERIALIZED ({_extend_itemsets("pairs")}),
quadruples(basket, codes) AS ({_extend_itemsets("triples")})
SELECT codes AS codigos, len(codes)::INTEGER AS tamano, count(*) AS cestas
FROM (FROM triples UNION ALL FROM quadruples) GROUP BY codes
"""

EXACT_DISTINCT_BUYERS = """
SELECT coalesce(month, 'total') AS periodo, count(*) AS lineas,
    count(DISTINCT invoice_no) AS facturas,
    count(DISTINCT cliente_id) FILTER (NOT es_invitado) AS clientes,
    count(DISTINCT producto_id) AS productos
FROM (
    SELECT *, strftime(fecha_utc, '%Y-%m') AS month
    FROM fact_transacciones JOIN dim_cliente USING (cliente_id) WHERE tipo_linea = 'VENTA'
) GROUP BY ROLLUP (month)
"""

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT day.fecha_dia, count(cliente_id) AS lineas_30_dias,
    count(DISTINCT cliente_id) AS clientes_30_dias
FROM ({_CALENDAR}) AS day LEFT JOIN ({IDENTIFIED_SALES}) AS sale
    ON sale.fecha_dia BETWEEN day.fecha_dia - 29 AND day.fecha_dia
GROUP BY ALL
"""

SORTED_TICKETS = """
SELECT pais, list(ticket ORDER BY ticket) AS tickets
FROM (
    SELECT pais, sum(revenue_bruto) AS ticket FROM fact_transacciones WHERE tipo_linea = 'VENTA'
    GROUP BY pais, fuente, invoice_no
) GROUP BY pais
"""

MONTHLY_REVENUE_BRIDGE = f"""
WITH months AS (
    SELECT producto_id, {month("fecha_utc")} AS mes,
        sum(if(tipo_linea = 'VENTA', cantidad, 0))::BIGINT AS units, {REVENUE_TOTALS}
    FROM fact_transacciones GROUP BY 1, 2
), changes AS (
    SELECT mes, CASE WHEN coalesce(was.units, 0) = 0 THEN 'new'
            WHEN coalesce(now.units, 0) = 0 THEN 'lost' ELSE 'kept' END AS fate,
        coalesce(now.revenue_bruto, 0) - coalesce(was.revenue_bruto, 0) AS growth,
        coalesce(was.revenue_devolucion, 0) - coalesce(now.revenue_devolucion, 0) AS saved,
        {ratio("(now.units - was.units) * was.revenue_bruto", "was.units")} AS volume
    FROM months AS now
    FULL JOIN (SELECT * REPLACE ((mes + INTERVAL 1 MONTH)::DATE AS mes) FROM months) AS was
        USING (producto_id, mes)
)
SELECT mes, {total("growth + saved")} AS cambio_neto,
    {total("if(fate = 'kept', volume, 0)")} AS por_volumen,
    {total("if(fate = 'kept', growth - volume, 0)")} AS por_precio,
    {total("if(fate = 'new', growth, 0)")} AS por_productos_nuevos,
    {total("if(fate = 'lost', growth, 0)")} AS por_productos_perdidos,
    {total("saved")} AS por_devoluciones
FROM changes WHERE mes > (SELECT min(mes) FROM months) AND mes <= (SELECT max(mes) FROM months)
GROUP BY mes
"""

RETURN_RATE_OUTLIERS = f"""
WITH counts AS (
    SELECT stock_code, nombre, categoria, count(*) FILTER (tipo_linea = 'VENTA') AS ventas,
        count(*) FILTER (tipo_linea = 'DEVOLUCION') AS devoluciones,
        sum(revenue_devolucion)::DOUBLE AS refunded
    FROM {_FACT_PRODUCT_JOIN} GROUP BY 1, 2, 3 HAVING ventas > 0
), expected AS (
    SELECT *, ventas * (sum(devoluciones) OVER category / sum(ventas) OVER category) AS esperadas
    FROM counts WINDOW category AS (PARTITION BY categoria)
)
SELECT * EXCLUDE (refunded), 2 * (sqrt(devoluciones) - sqrt(esperadas)) AS puntaje,
    refunded * (devoluciones - esperadas) / devoluciones AS revenue_en_exceso
FROM expected WHERE puntaje >= 3
"""
