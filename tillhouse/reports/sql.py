"""DuckDB reference queries that define the expected output of the business reports."""

from tillhouse.functions.sql import REVENUE_TOTALS, month, percentage, ratio, total

_FACT_PRODUCT_JOIN = "fact_transacciones JOIN dim_producto USING (producto_id)"

REPORT_MONTHLY_NET_SALES = f"""
SELECT {month("fecha_utc")} AS mes, {REVENUE_TOTALS}
FROM fact_transacciones GROUP BY mes ORDER BY mes
"""

REPORT_CATEGORY_RETURNS = f"""
SELECT categoria, {total("revenue_bruto")} AS revenue_bruto_total,
    {total("revenue_devolucion")} AS revenue_devolucion_total,
    {percentage("revenue_devolucion_total", "revenue_bruto_total")} AS proporcion_devolucion_pct
FROM {_FACT_PRODUCT_JOIN} GROUP BY categoria ORDER BY revenue_bruto_total DESC, categoria
"""

REPORT_TOP_NET_PRODUCTS = f"""
SELECT stock_code, nombre, {total("revenue_neto")} AS revenue_neto_total
FROM {_FACT_PRODUCT_JOIN} GROUP BY ALL ORDER BY revenue_neto_total DESC, stock_code LIMIT 10
"""

UNIT_TOTALS = """
sum(if(tipo_linea = 'VENTA', cantidad, 0))::BIGINT AS unidades_vendidas,
sum(if(tipo_linea = 'DEVOLUCION', abs(cantidad::BIGINT), 0))::BIGINT AS unidades_devueltas
"""

REPORT_TOP_RETURN_RATE = f"""
SELECT *, {percentage("unidades_devueltas", "unidades_vendidas")} AS tasa_devolucion_pct
FROM (SELECT stock_code, nombre, {UNIT_TOTALS} FROM {_FACT_PRODUCT_JOIN} GROUP BY ALL)
WHERE unidades_vendidas > 0 ORDER BY tasa_devolucion_pct DESC, stock_code LIMIT 10
"""

_VOLUME_AGGREGATES = f"""
count(DISTINCT invoice_no) AS cantidad_facturas, count(*) AS cantidad_lineas,
{ratio("sum(revenue_bruto)", "cantidad_lineas")} AS ticket_promedio_por_linea
"""

REPORT_COUNTRY_TICKETS = f"""
SELECT pais, {_VOLUME_AGGREGATES},
    {ratio("sum(revenue_bruto)", "cantidad_facturas")} AS ticket_promedio_por_factura
FROM fact_transacciones WHERE tipo_linea = 'VENTA'
GROUP BY pais ORDER BY cantidad_facturas DESC, pais
"""

REPORT_GUESTS_VS_IDENTIFIED = f"""
SELECT es_invitado, {_VOLUME_AGGREGATES}, {total("revenue_neto")} AS revenue_neto_total
FROM fact_transacciones JOIN dim_cliente USING (cliente_id)
WHERE tipo_linea = 'VENTA' GROUP BY es_invitado
"""

REPORT_PRODUCTS_WITHOUT_NAME = """
SELECT stock_code, nombre, categoria FROM dim_producto WHERE nombre = 'SIN_DESCRIPCION' ORDER BY 1
"""

REPORT_PRODUCT_COUNT = (
    "SELECT count(DISTINCT stock_code) AS total_codigos_unicos FROM dim_producto"
)

REPORT_RETURN_REVIEW = f"""
SELECT *, {percentage("revenue_devolucion", "revenue_bruto")} AS tasa_devolucion_revenue_pct
FROM (SELECT stock_code, nombre, categoria, {REVENUE_TOTALS} FROM {_FACT_PRODUCT_JOIN} GROUP BY ALL)
WHERE revenue_bruto > 0
ORDER BY tasa_devolucion_revenue_pct DESC, revenue_bruto DESC, stock_code LIMIT 15
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS informe, count(*) AS filas, {total(control_expr)} AS total FROM ({query})"
    for name, query, control_expr in (
        ("report_monthly_net_sales", REPORT_MONTHLY_NET_SALES, "revenue_neto"),
        ("report_category_returns", REPORT_CATEGORY_RETURNS, "revenue_bruto_total"),
        ("report_top_net_products", REPORT_TOP_NET_PRODUCTS, "revenue_neto_total"),
        ("report_top_return_rate", REPORT_TOP_RETURN_RATE, "unidades_devueltas"),
        ("report_country_tickets", REPORT_COUNTRY_TICKETS, "cantidad_lineas"),
        ("report_guests_vs_identified", REPORT_GUESTS_VS_IDENTIFIED, "cantidad_lineas"),
        ("report_products_without_name", REPORT_PRODUCTS_WITHOUT_NAME, "0"),
        ("report_product_count", REPORT_PRODUCT_COUNT, "total_codigos_unicos"),
        ("report_return_review", REPORT_RETURN_REVIEW, "revenue_devolucion"),
    )
)
