"""Deduplicate streamed rows by origin, since Spark's file source may deliver a file twice.

If a file name in a micro-batch contains a glob character, such as a bracket, the batch's other
files are duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize, materialize_with_metrics

ORIGIN_COLUMN = "_origin"


def build_origin_column(file_col: str, row_index: Column) -> Column:
    """Build a struct column of the row's source file and its zero-based index in that file."""
    return F.struct(F.col(file_col).alias("file"), row_index.alias("row")).alias(
        ORIGIN_COLUMN
    )


def select_with_origin(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, plus the origin column if present."""
    return df.select(*columns, *{ORIGIN_COLUMN} & set(df.columns))


def materialize_deduplicated(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize the batch, deduplicated by origin. Shuffles only if a file was duplicated."""
    if ORIGIN_COLUMN not in batch.columns:
        return materialize(batch, "batch", spark)
    first_row_files = F.collect_list(
        F.when(F.col(f"{ORIGIN_COLUMN}.row") == 0, F.col(f"{ORIGIN_COLUMN}.file"))
    )
    duplicate_count = F.size(first_row_files) - F.size(
        F.array_distinct(first_row_files)
    )
    df, metrics = materialize_with_metrics(
        batch, "batch", spark, repeats=duplicate_count
    )
    if metrics["repeats"]:
        return materialize(
            df.dropDuplicates([ORIGIN_COLUMN]).drop(ORIGIN_COLUMN), "batch"
        )
    return df.drop(ORIGIN_COLUMN)
