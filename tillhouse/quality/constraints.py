"""Warehouse table constraints, checked on staged lines because Parquet doesn't enforce them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.rules import (
    Rules,
    count_duplicates,
    count_violations,
    first_violated_rule,
)
from tillhouse.quality.errors import ConstraintError
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.tables import LONG, MAX_LENGTHS, STAGED_LINES, TEXT, Table, extended
from tillhouse.vocabulary import LINE_TYPES, SALE
from tillhouse.warehouse.dimensions import resolve_ids

LOADABLE = "cargable"

_CLASSIFIED = extended(STAGED_LINES.schema, veredicto=TEXT, copias=LONG)
LOADABLE_LINES = Table("lote_cargable", _CLASSIFIED)
QUARANTINED_LINES = Table("cuarentena_lote", _CLASSIFIED)


def is_sale_without_price() -> Column:
    return (F.col("tipo_linea") == SALE) & (F.col("precio_unitario") <= 0)


def row_constraints() -> Rules:
    """Return the violation condition for each row-level constraint on staged lines."""
    return {
        **{f"nulo:{name}": F.col(name).isNull() for name in STAGED_LINES.columns},
        **{
            f"largo:{name}": F.length(name) > limit
            for name, limit in MAX_LENGTHS.items()
        },
        "codigo_vacio": F.col("stock_code") == "",
        "tipo_invalido": ~F.col("tipo_linea").isin(*LINE_TYPES),
        "precio_negativo": F.col("precio_unitario") < 0,
        "venta_sin_precio": is_sale_without_price(),
    }


def enforce_row_constraints(lines: DataFrame) -> None:
    """Raise one ``ConstraintError`` listing every violated row constraint."""
    violations = (
        count_violations(lines, row_constraints())
        .where(F.col("violaciones") > 0)
        .collect()
    )
    if violations:
        raise ConstraintError(dict(violations))


def count_batch_violations(
    batch: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count the batch's violations of each row-level, foreign key and unique key constraint."""
    foreign_key_rules = {
        "producto_desconocido": F.col("stock_code").isNotNull()
        & F.col("producto_id").isNull(),
        "cliente_desconocido": F.col("customer_id").isNotNull()
        & F.col("cliente_id").isNull(),
    }
    resolved = resolve_ids(batch, products, customers)
    return count_violations(resolved, {**row_constraints(), **foreign_key_rules}).union(
        count_duplicates(batch, "natural_key", "clave_duplicada")
    )


def classify_batch(
    batch: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each distinct row with its count (``copias``) and validation status (``veredicto``).

    If distinct rows share a natural key, the correct one is ambiguous, so none is loadable.
    """
    distinct_rows = batch.groupBy(*STAGED_LINES.columns).agg(
        F.count("*").alias("copias")
    )
    conflicting_keys = (
        distinct_rows.groupBy("natural_key")
        .agg(F.count("*").alias("claims"))
        .where(F.col("claims") > 1)
    )
    quarantine_reason = first_violated_rule(
        {
            "restriccion": first_violated_rule(row_constraints()).isNotNull(),
            "sin_dimension": ~F.col("resuelta"),
            "clave_en_conflicto": F.col("claims").isNotNull(),
        }
    )
    return (
        resolve_ids(distinct_rows, products, customers)
        .transform(skew_join, conflicting_keys, ["natural_key"], "left")
        .withColumn("veredicto", F.coalesce(quarantine_reason, F.lit(LOADABLE)))
        .select(*LOADABLE_LINES.columns)
    )


def split_batch(
    staging: TableStore, batch: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Publish the batch as loadable and quarantine tables, and return the loadable rows."""
    classified = materialize(classify_batch(batch, products, customers), "marked")
    is_loadable = F.col("veredicto") == LOADABLE
    run_concurrently(
        staging.spark,
        lambda: staging.overwrite(LOADABLE_LINES, classified.where(is_loadable)),
        lambda: staging.overwrite(QUARANTINED_LINES, classified.where(~is_loadable)),
    )
    staging.publish()
    return staging.read(LOADABLE_LINES).select(*STAGED_LINES.columns)
