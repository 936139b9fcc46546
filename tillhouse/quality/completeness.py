"""Completeness checks for missing data, which row-level validation can't detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import extract_full_match
from tillhouse.operators.calendar import day_span, explode_days
from tillhouse.operators.running import SortedRows, max_before, row_number
from tillhouse.tables import LONG
from tillhouse.vocabulary import SOURCES

# Lookback for the same-weekday volume baseline. At least half of these weeks must be available.
BASELINE_WEEKS = 8


def find_invoice_gaps(df: DataFrame) -> DataFrame:
    """Find gaps in each source's invoice numbers and count the numbers the other source covers.

    Invoices, credit notes and write-offs share one sequence, so a leading letter is ignored.
    Each gap produces one row regardless of its size, so a mistyped number can't inflate the result.
    """
    source_flags = {source: F.col(f"in_{source}") for source in SOURCES}
    invoice_numbers = (
        df.withColumn(
            "number",
            extract_full_match("invoice_no", "[A-Z]?([0-9]{1,18}+)").cast(LONG),
        )
        .groupBy("number")
        .agg(
            *(
                F.bool_or(F.col("fuente") == source).alias(f"in_{source}")
                for source in SOURCES
            )
        )
        .dropna(subset="number")
    )
    current = F.struct("number", "position")
    with_previous = (
        SortedRows.of(invoice_numbers, [], ["number"])
        .with_running(position=row_number())
        .with_running(
            **{
                name: max_before(F.when(flag, current))
                for name, flag in source_flags.items()
            }
        )
        .rows.withColumns(
            {name: F.when(flag, F.col(name)) for name, flag in source_flags.items()}
        )
        .unpivot(["number", "position"], list(SOURCES), "fuente", "previous")
    )
    return with_previous.select(
        "fuente",
        (F.col("previous.number") + 1).alias("desde"),
        (F.col("number") - 1).alias("hasta"),
        (F.col("number") - F.col("previous.number") - 1).alias("faltantes"),
        (F.col("position") - F.col("previous.position") - 1).alias("en_otra_fuente"),
    ).where(F.col("faltantes") > 0)


def check_file_volumes(deliveries: DataFrame, factor: int = 2) -> DataFrame:
    """Return each calendar day's row count and baseline, flagging deviations beyond ``factor``.

    The baseline is the lower median of recent counts for the same weekday, so a single outlier
    doesn't shift it. Counts for small files are noisy, so the deviation must also exceed the range
    of those counts, excluding the largest.
    """
    day = F.col("fecha_archivo")
    row_count = F.col("filas")
    baseline = F.col("filas_habituales")
    daily_counts = deliveries.groupBy(day).agg(F.count("*").alias("filas"))
    date_range = daily_counts.agg(day_span("fecha_archivo").alias("span"))
    window = (
        Window.partitionBy(F.dayofweek(day))
        .orderBy(day)
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    sample_size = F.array_size("earlier")
    median = F.get("earlier", ((sample_size - 1) / 2).cast("int"))
    spread = F.get("earlier", sample_size - 2) - F.get("earlier", 0)
    alert = (
        F.when((row_count == 0) & (baseline > 0), "sin_archivo")
        .when(F.abs(row_count - baseline) <= spread, None)
        .when(row_count * factor < baseline, "bajo")
        .when(row_count > baseline * factor, "alto")
    )
    return (
        date_range.select(explode_days(F.col("span")).alias("fecha_archivo"))
        .join(daily_counts, "fecha_archivo", "left")
        .fillna(0)
        .withColumn("earlier", F.sort_array(F.collect_list(row_count).over(window)))
        .withColumn(
            "filas_habituales", F.when(sample_size * 2 >= BASELINE_WEEKS, median)
        )
        .select(day, row_count, baseline, alert.alias("alerta"))
    )
