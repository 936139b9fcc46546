"""DuckDB SQL for each model's evaluation rows and baselines."""

from tillhouse.analytics.sql import IDENTIFIED_SALES, LAST_DAY
from tillhouse.functions.sql import total

NAMED_PRODUCTS = """
SELECT producto_id, stock_code, CASE
    WHEN categoria NOT IN ('Electronica', 'Hogar', 'Ropa', 'Deportes', 'Papeleria')
        THEN 'sin_etiqueta'
    WHEN producto_id % 5 = 0 THEN 'prueba' ELSE 'entrenamiento' END AS conjunto, categoria
FROM dim_producto WHERE nombre <> 'SIN_DESCRIPCION'
"""

CUSTOMER_PROFILES = f"""
SELECT customer_id, ({LAST_DAY} - max(fecha_dia))::INTEGER AS recencia,
    count(DISTINCT invoice_no) AS frecuencia, {total("revenue_bruto")} AS revenue_bruto
FROM ({IDENTIFIED_SALES}) GROUP BY customer_id
"""

PURCHASES = f"""
SELECT DISTINCT customer_id, stock_code, {LAST_DAY} - fecha_dia < 90 AS held_out
FROM ({IDENTIFIED_SALES}) JOIN dim_producto USING (producto_id)
"""

BEST_SELLER_RECOMMENDATIONS = f"""
WITH owned AS (FROM ({PURCHASES}) WHERE NOT held_out)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, stock_code)::INTEGER
        AS posicion,
    stock_code
FROM (SELECT DISTINCT customer_id FROM owned)
JOIN (SELECT stock_code, count(*) AS buyers FROM owned GROUP BY stock_code) ON true
ANTI JOIN owned USING (customer_id, stock_code)
QUALIFY posicion <= 10
"""

TEST_SALES = f"""
SELECT transaccion_id, EXISTS (
    FROM fact_transacciones AS back
    WHERE back.tipo_linea = 'DEVOLUCION' AND back.cliente_id = sale.cliente_id
        AND back.producto_id = sale.producto_id AND back.fecha_utc > sale.fecha_utc
        AND back.fecha_utc <= sale.fecha_utc + INTERVAL 30 DAYS) AS devuelta
FROM ({IDENTIFIED_SALES}) AS sale WHERE {LAST_DAY} - fecha_dia BETWEEN 31 AND 150
"""

HOLDOUT_REVENUE = f"""
WITH sold AS (FROM fact_transacciones JOIN dim_producto USING (producto_id))
SELECT categoria, fecha_dia, {total("revenue_bruto")} AS revenue_bruto
FROM (
    SELECT categoria, {LAST_DAY} - unnest(range(28))::INTEGER AS fecha_dia
    FROM (SELECT DISTINCT categoria FROM sold)
) LEFT JOIN sold USING (categoria, fecha_dia) GROUP BY ALL
"""
