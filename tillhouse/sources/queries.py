"""Predefined queries that normalize raw input to the common schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import drop
from tillhouse.sources.exports import COMMON_COLUMNS
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.store import TableStore
from tillhouse.tables import DROPPED_FILES


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily and history exports into one typed schema, tagging rows with their source."""
    return DataFolder(spark, data_dir).typed_rows.select(*COMMON_COLUMNS)


def ingest_csv_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing CSV files and return both the staged and the quarantined records."""
    staging = TableStore.temporary(spark, "staging")
    drop.ingest_files(staging, DataFolder(spark, data_dir).read(DROPPED_FILES))
    staging.publish()
    return (
        staging.read(drop.INGESTED_ROWS)
        .withColumn("estado", F.lit(drop.WELL_FORMED))
        .unionByName(staging.read(drop.QUARANTINED_RECORDS), allowMissingColumns=True)
        .select("archivo", "estado", *COMMON_COLUMNS)
    )
