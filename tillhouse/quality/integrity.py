"""Integrity checks for the stored warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import line_type
from tillhouse.functions.numbers import amount
from tillhouse.operators.rules import (
    count_duplicates,
    count_violations,
    aggregate_violations,
)
from tillhouse.tables import TOTAL
from tillhouse.vocabulary import RUN_STATES


def audit_warehouse(
    facts: DataFrame, products: DataFrame, customers: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the rows that violate each key, value and consistency rule."""
    quantity = F.col("cantidad")
    price = F.col("precio_unitario")
    net = F.col("revenue_neto")
    fact_rules = {
        "precio_negativo": price < 0,
        "tipo_incoherente": F.col("tipo_linea") != line_type(quantity),
        "importe_incoherente": net != amount(quantity, price, TOTAL),
        "neto_incoherente": net != F.col("revenue_bruto") - F.col("revenue_devolucion"),
    }
    violation_counts = (
        _check_foreign_key(
            facts, products, "producto_id", "hecho_sin_producto", "producto_sin_hechos"
        ),
        _check_foreign_key(
            facts, customers, "cliente_id", "hecho_sin_cliente", "cliente_sin_hechos"
        ),
        count_duplicates(facts, "natural_key", "natural_key_duplicada"),
        count_duplicates(products, "stock_code", "stock_code_duplicado"),
        count_duplicates(customers, "customer_id", "customer_id_duplicado"),
        count_violations(facts, fact_rules),
        count_violations(runs, {"estado_invalido": ~F.col("estado").isin(*RUN_STATES)}),
    )
    return reduce(DataFrame.union, violation_counts)


def _check_foreign_key(
    facts: DataFrame,
    dimension: DataFrame,
    id_column: str,
    orphan_rule: str,
    unused_rule: str,
) -> DataFrame:
    """Count orphaned facts and unused dimension rows, aggregating facts by ID before the join."""
    fact_counts = facts.groupBy(id_column).agg(F.count("*").alias("facts"))
    joined = fact_counts.join(
        dimension.select(id_column, F.lit(True).alias("member")), id_column, "full"
    )
    orphan_count = F.sum(F.when(F.col("member").isNull(), F.col("facts")))
    return aggregate_violations(
        joined,
        {
            orphan_rule: F.coalesce(orphan_count, F.lit(0)),
            unused_rule: F.count_if(F.col("facts").isNull()),
        },
    )
