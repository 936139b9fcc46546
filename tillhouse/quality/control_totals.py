"""Control totals that reconcile row counts and amounts from the exports to the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.lines import LINE_KEY
from tillhouse.cleaning.rejects import extended_reject_reason
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import amount, total
from tillhouse.functions.ordering import blanks_last, min_struct, nulls_last
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize
from tillhouse.vocabulary import SOURCES


def control_totals(lines: DataFrame) -> DataFrame:
    """Count normalized rows and sum their amounts by source, month and outcome (``destino``).

    The row retained by deduplication is ``cargada``, or ``rechazada`` if it fails the extended
    rules. A dropped row is ``otra_fuente`` if the retained row is from another source, or
    ``repetida`` if it has the same customer and timestamp. Otherwise it is ``absorbida``: possibly
    a real sale removed as a duplicate.
    """
    priority = F.array_position(F.lit(list(SOURCES)), F.col("fuente")).alias("priority")
    # Duplicates of a version differ only in text columns, of which only country can cause a reject.
    preferred = min_struct(
        *blanks_last("country"), extended_reject_reason().isNotNull().alias("rejected")
    )
    versions = lines.groupBy(
        F.struct(*LINE_KEY).alias("line"),
        F.struct(priority, *nulls_last("fecha_utc"), "customer_id").alias("version"),
        "fuente",
    ).agg(F.count("*").alias("copies"), preferred["rejected"].alias("rejected"))
    versions = materialize(versions, "versions")
    retained_versions = versions.groupBy("line").agg(F.min("version").alias("winner"))

    def allocate(outcome: Column | str, row_count: Column) -> Column:
        return F.struct(
            F.lit(outcome).alias("destino"), row_count.cast("long").alias("rows")
        )

    copies = F.col("copies")
    is_lower_priority = F.col("version.priority") > F.col("winner.priority")
    retained = allocate(
        F.when(F.col("rejected"), "rechazada").otherwise("cargada"), F.lit(1)
    )
    allocations = (
        F.when(
            F.col("version") == F.col("winner"),
            F.array(retained, allocate("repetida", copies - 1)),
        )
        .when(is_lower_priority, F.array(allocate("otra_fuente", copies)))
        .otherwise(F.array(allocate("absorbida", copies)))
    )
    line_amount = amount(F.col("line.quantity"), F.col("line.unit_price"))
    row_count = F.col("rows")
    return (
        skew_join(versions, retained_versions, ["line"])
        .select(
            "fuente",
            month_start("version.fecha_utc").alias("mes"),
            "line",
            F.inline(allocations),
        )
        .where(row_count > 0)
        .groupBy("fuente", "mes", "destino")
        .agg(
            F.sum(row_count).alias("filas"),
            F.sum(F.when(line_amount.isNull(), row_count).otherwise(0)).alias(
                "sin_importe"
            ),
            total(line_amount * row_count).alias("importe"),
        )
    )
