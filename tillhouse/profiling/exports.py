"""Per-source profiles of the exports. String comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_export_time
from tillhouse.functions.numbers import (
    parse_customer_number,
    parse_price,
    parse_quantity,
    percentage,
)
from tillhouse.functions.text import null_if_empty, trimmed
from tillhouse.operators.running import top_per_group
from tillhouse.sources.exports import (
    COMMON_COLUMNS,
    FIELDS,
    LAYOUTS,
    ExportLayout,
    typed,
)
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.tables import INT, LONG, PRICE, TEXT, TIME, schema
from tillhouse.vocabulary import SOURCES

# Number of example values to show per field.
EXAMPLE_COUNTS = {"stock_code": 10, "invoice_date": 5}

# Data type and parser for each non-string field.
_PARSERS = {
    "quantity": (INT, parse_quantity),
    "invoice_date": (TIME, parse_export_time),
    "unit_price": (PRICE, parse_price),
    "customer_id": (LONG, parse_customer_number),
}


def _count_rows_where(condition: Column) -> Column:
    """Count export rows matching ``condition``, weighting each pre-aggregated row by ``copias``."""
    return F.sum(F.when(condition, F.col("copias")).otherwise(0))


def _with_percentage(name: str) -> tuple[str, Column]:
    return name, percentage(F.col(name), F.col("filas")).alias(f"{name}_pct")


def build_all_profiles(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build all profiles of the raw exports, keyed by section title."""
    typed_df = typed(raw_df)
    return {
        "Overview": summarize_sources(typed_df),
        "Column types": count_unparseable_values(raw_df).orderBy("fuente", "posicion"),
        "Missing values": count_missing_values(raw_df).orderBy("fuente", "columna"),
        "Examples": select_example_values(typed_df),
        "A code with several descriptions": find_description_variants(typed_df).where(
            "es_ejemplo"
        ),
        "Largest countries": top_countries(typed_df),
    }


def summarize_sources(df: DataFrame) -> DataFrame:
    """Return row counts, duplicate counts, value ranges and suspect-value rates per source."""
    return (
        _row_metrics(df)
        .join(_distinct_metrics(df), "fuente")
        .select(
            "fuente",
            "filas",
            "filas_duplicadas",
            *_with_percentage("cantidad_no_positiva"),
            "cantidad_min",
            "cantidad_max",
            *_with_percentage("precio_no_positivo"),
            "precio_min",
            "precio_max",
            "codigos_unicos",
            *_with_percentage("codigos_con_letra"),
            "codigos_con_variacion",
            *_with_percentage("sin_cliente"),
            "fecha_min",
            "fecha_max",
            "fechas_ilegibles",
            "paises_unicos",
        )
    )


def _row_metrics(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*COMMON_COLUMNS)
        .agg(F.count("*").alias("copias"))
        .withColumn("fecha", parse_export_time("invoice_date"))
        .groupBy("fuente")
        .agg(
            F.sum("copias").alias("filas"),
            F.sum(F.col("copias") - 1).alias("filas_duplicadas"),
            _count_rows_where(F.col("quantity") <= 0).alias("cantidad_no_positiva"),
            F.min("quantity").alias("cantidad_min"),
            F.max("quantity").alias("cantidad_max"),
            _count_rows_where(F.col("unit_price") <= 0).alias("precio_no_positivo"),
            F.min("unit_price").alias("precio_min"),
            F.max("unit_price").alias("precio_max"),
            _count_rows_where(F.col("stock_code").rlike("^[A-Za-z]")).alias(
                "codigos_con_letra"
            ),
            _count_rows_where(F.col("customer_id").isNull()).alias("sin_cliente"),
            F.min("fecha").alias("fecha_min"),
            F.max("fecha").alias("fecha_max"),
            _count_rows_where(F.col("fecha").isNull()).alias("fechas_ilegibles"),
        )
    )


def _distinct_metrics(df: DataFrame) -> DataFrame:
    """Count distinct codes and countries in one scan. Each is null in the other's grouping set."""
    has_variants = F.col("stock_code").isNotNull() & (F.col("descriptions") > 1)
    product_cols = ["fuente", "stock_code", "description"]
    country_cols = ["fuente", "country"]
    return (
        df.groupingSets([product_cols, country_cols], *product_cols, "country")
        .count()
        .groupBy("fuente", "stock_code")
        .agg(
            F.count("description").alias("descriptions"),
            F.count("country").alias("countries"),
        )
        .groupBy("fuente")
        .agg(
            F.count("stock_code").alias("codigos_unicos"),
            F.count_if(has_variants).alias("codigos_con_variacion"),
            F.sum("countries").alias("paises_unicos"),
        )
    )


def column_types(layout: ExportLayout) -> dict[str, str]:
    """Map each header column to the data type it is parsed as."""
    types = (_PARSERS[field][0] if field in _PARSERS else TEXT for field in FIELDS)
    return {
        name: t.simpleString() for name, t in zip(layout.csv_schema.fieldNames(), types)
    }


def count_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Report type, value count, parse failures and smallest failing value per source and column."""
    is_parseable = {
        field: parse(field).isNotNull() for field, (_, parse) in _PARSERS.items()
    }
    unparseable = {
        f"bad_{f}": F.when(~is_parseable.get(f, F.lit(True)), F.col(f)) for f in FIELDS
    }
    metric_exprs = (
        F.struct(
            F.count(field).alias("valores"),
            F.count(f"bad_{field}").alias("ilegibles"),
            F.min(f"bad_{field}").alias("ejemplo"),
        )
        for field in FIELDS
    )
    metrics = (
        raw_df.withColumns({field: null_if_empty(F.col(field)) for field in FIELDS})
        .withColumns(unparseable)
        .groupBy("fuente")
        .agg(F.array(*metric_exprs).alias("figures"))
        .select("fuente", F.posexplode("figures").alias("offset", "figure"))
        .select("fuente", (F.col("offset") + 1).alias("posicion"), "figure.*")
    )
    column_metadata = [
        {"fuente": layout.source, "posicion": position, "columna": name, "tipo": dtype}
        for layout in LAYOUTS
        for position, (name, dtype) in enumerate(column_types(layout).items(), start=1)
    ]
    metadata_schema = schema(fuente=TEXT, posicion=INT, columna=TEXT, tipo=TEXT)
    all_columns = create_literal_df(
        raw_df.sparkSession, column_metadata, metadata_schema
    )
    return all_columns.join(metrics, ["fuente", "posicion"], "left").fillna(0)


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per source and field in the raw exports."""
    value = F.col("valor")
    metrics = (
        raw_df.unpivot("fuente", list(FIELDS), "columna", "valor")
        .groupBy("fuente", "columna", null_if_empty(value).alias("valor"))
        .agg(F.count("*").alias("copias"))
        .groupBy("fuente", "columna")
        .agg(
            F.sum("copias").alias("filas"),
            _count_rows_where(value.isNull()).alias("nulos"),
            _count_rows_where(trimmed(value) == "").alias("en_blanco"),
            F.count(value).alias("distintos"),
        )
    )
    fields = [
        {"fuente": source, "columna": field} for source in SOURCES for field in FIELDS
    ]
    all_fields = create_literal_df(
        raw_df.sparkSession, fields, schema(fuente=TEXT, columna=TEXT)
    )
    return all_fields.join(metrics, ["fuente", "columna"], "left").fillna(0)


def find_description_variants(df: DataFrame) -> DataFrame:
    """Find codes with multiple descriptions, flagging each source's lowest code as the example."""
    variants = (
        df.dropna(subset=["stock_code", "description"])
        .groupBy("fuente", "stock_code", "description")
        .agg(F.count("*").alias("copias"))
        .groupBy("fuente", "stock_code")
        .agg(
            F.count("*").alias("variantes"),
            F.sort_array(F.collect_list("description")).alias("descripciones"),
            F.sum("copias").alias("filas"),
        )
        .where(F.col("variantes") > 1)
    )
    variants = materialize(variants, "variants")
    examples = variants.groupBy("fuente").agg(F.min("stock_code").alias("example"))
    # Safe to broadcast: one row per source.
    joined = variants.join(F.broadcast(examples), "fuente")
    return joined.withColumn(
        "es_ejemplo", F.col("stock_code") == F.col("example")
    ).drop("example")


def select_example_values(df: DataFrame) -> DataFrame:
    """Return the first few distinct stock codes and date strings per source, by sort order."""
    values = (
        df.unpivot("fuente", list(EXAMPLE_COUNTS), "campo", "valor").dropna().distinct()
    )
    limits = F.map_from_arrays(
        F.lit(list(EXAMPLE_COUNTS)), F.lit(list(EXAMPLE_COUNTS.values()))
    )
    return (
        top_per_group(
            values,
            ["fuente", "campo"],
            ["valor"],
            max(EXAMPLE_COUNTS.values()),
            "posicion",
        )
        .where(F.col("posicion") <= limits[F.col("campo")])
        .select("fuente", "campo", "posicion", "valor")
    )


def top_countries(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top countries by row count for each source."""
    with_country = df.dropna(subset="country")
    counts = with_country.groupBy("fuente", "country").agg(F.count("*").alias("filas"))
    top = top_per_group(
        counts, ["fuente"], [F.desc("filas"), "country"], limit, "posicion"
    )
    return top.select("fuente", "posicion", "country", "filas")


def find_heavy_hitters(df: DataFrame, fields: list[str], k: int = 100) -> DataFrame:
    """Find the values of the given string fields that occur in at least 1/``k`` of all rows.

    Builds one frequent-items sketch per field in a single pass, so memory and shuffle size are
    independent of cardinality. Counts are never underestimated, so no heavy hitter is missed, and
    are overestimated by less than 3% of the threshold.
    """
    sketches = (
        F.expr(f"approx_top_k({field}, {2 * k}, {100 * k})") for field in fields
    )
    by_field = F.map_from_arrays(F.lit(fields), F.array(*sketches))
    return (
        df.agg(by_field.alias("by_field"), F.count("*").alias("filas_total"))
        .select(F.explode("by_field").alias("campo", "counts"), "filas_total")
        .select("campo", F.inline("counts").alias("valor", "filas"), "filas_total")
        .where(
            F.col("valor").isNotNull() & (F.col("filas") * k >= F.col("filas_total"))
        )
    )
