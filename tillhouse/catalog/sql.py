"""DuckDB reference SQL for the expected results of the catalog queries."""

from tillhouse.cleaning.sql import NORMALIZE_LINES
from tillhouse.functions.sql import total, trimmed


def _normalize_phrase(expr: str) -> str:
    return rf"upper(array_to_string(regexp_extract_all({expr}, '[\p{{L}}\p{{Nd}}]+'), ' '))"


CATEGORIZE_BY_KEYWORDS = f"""
WITH keywords AS (
    SELECT {_normalize_phrase("palabra")} AS phrase, categoria AS suggested, prioridad FROM categoria_palabras
    WHERE phrase <> '' AND categoria IS NOT NULL
)
SELECT stock_code,
    coalesce(first(suggested ORDER BY prioridad, suggested, phrase), 'SIN_CATEGORIA') AS categoria,
    first(phrase ORDER BY prioridad, suggested, phrase) AS palabra,
    count(DISTINCT suggested)::INTEGER AS candidatas
FROM dim_producto LEFT JOIN keywords ON nombre <> 'SIN_DESCRIPCION'
    AND contains(' ' || {_normalize_phrase("nombre")} || ' ', ' ' || phrase || ' ')
GROUP BY stock_code
"""

_CATEGORIES = "['Electronica', 'Hogar', 'Ropa', 'Deportes', 'Papeleria']"

APPLY_CATALOG_FEED = f"""
WITH latest AS (
    SELECT upper({trimmed("stock_code")}) AS code, spelling, activo AS flag
    FROM catalogo_productos JOIN (SELECT unnest({_CATEGORIES}) AS spelling)
        ON lower(spelling) = lower({trimmed("categoria")})
    WHERE code <> '' AND fecha_cambio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY fecha_cambio DESC, spelling, activo DESC NULLS LAST) = 1
)
SELECT producto_id, stock_code, coalesce(spelling, stored.categoria) AS categoria,
    coalesce(flag, stored.activo) AS activo,
    (spelling <> stored.categoria OR flag <> stored.activo) IS TRUE AS cambiado
FROM dim_producto AS stored LEFT JOIN latest ON code = stock_code
"""

BUILD_DIM_CATEGORIA = f"""
WITH categories AS (
    SELECT unnest(range(1, 7)) AS categoria_id, unnest(['SIN_CATEGORIA'] || {_CATEGORIES}) AS name
)
SELECT categoria_id, name AS categoria, count(DISTINCT producto_id) AS productos,
    count(DISTINCT producto_id) FILTER (activo) AS activos, count(transaccion_id) AS lineas,
    {total("revenue_neto")} AS revenue_neto
FROM categories
LEFT JOIN dim_producto ON name = if(categoria IN {_CATEGORIES}, categoria, 'SIN_CATEGORIA')
LEFT JOIN fact_transacciones USING (producto_id)
GROUP BY categoria_id, name
"""

PRODUCT_CODE_FAMILIES = f"""
WITH RECURSIVE names AS MATERIALIZED (
    SELECT DISTINCT stock_code, upper(description) AS name FROM ({NORMALIZE_LINES})
    WHERE tipo_linea = 'VENTA' AND unit_price > 0 AND stock_code <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT one.stock_code AS near, other.stock_code AS far
    FROM names AS one JOIN names AS other USING (name) WHERE name <> ''
), reach(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM names
    UNION SELECT stock_code, far FROM reach JOIN links ON near = relative
)
SELECT stock_code, min(relative) AS familia, count(*) AS tamano FROM reach GROUP BY stock_code
"""
