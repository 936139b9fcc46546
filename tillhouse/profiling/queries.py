"""Predefined profiling queries for the exports and landing files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning.queries import normalize_lines
from tillhouse.profiling import exports, files
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.queries import union_sources
from tillhouse.tables import DROPPED_FILES

log = logging.getLogger(__name__)


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's size, duplicates, suspect values and ranges, and log its schema."""
    data = DataFolder(spark, data_dir)
    for export in data.exports:
        log.info(
            "Columns of %s: %s",
            export.layout.source,
            exports.column_types(export.layout),
        )
    return exports.summarize_sources(data.typed_rows)


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's columns with their data types and counts of unparseable values."""
    return exports.count_unparseable_values(DataFolder(spark, data_dir).raw_rows)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per source and field."""
    return exports.count_missing_values(DataFolder(spark, data_dir).raw_rows)


def profile_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product codes that appear with more than one description."""
    return exports.find_description_variants(union_sources(spark, data_dir))


def profile_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few raw codes and dates from each source to illustrate their formats."""
    return exports.select_example_values(union_sources(spark, data_dir))


def profile_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by row count for each source."""
    return exports.top_countries(union_sources(spark, data_dir))


def profile_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which column of each landing file holds the quantity, price, code and so on."""
    return files.infer_header_roles(DataFolder(spark, data_dir).read(DROPPED_FILES))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file under a different name."""
    return files.find_duplicate_files(DataFolder(spark, data_dir).read(DROPPED_FILES))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: codes, customers and countries that occur in at least 1% of export rows."""
    lines = normalize_lines(spark, data_dir)
    return exports.find_heavy_hitters(lines, ["stock_code", "customer_id", "country"])
