"""Ingest a drop folder of many small CSV files in mixed layouts.

Each file is loaded as one row of name and binary content, then split into records by the task that
reads it. Ingestion therefore needs no shuffle and scales with the number of files.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_csv_fields, split_csv_records, unquoted
from tillhouse.session import run_concurrently
from tillhouse.sources import exports
from tillhouse.sources.arrivals import build_origin_column
from tillhouse.sources.csv_files import ENCODING
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.tables import BYTES, TEXT, Table, extended, schema

WELL_FORMED = "ok"
PADDED = "completado"
MALFORMED = "mal_formado"
HEADER_ONLY = "sin_registros"
UNKNOWN_HEADER = "cabecera_desconocida"

INGESTED_ROWS = Table("stg_archivos", extended(exports.COMMON_SCHEMA, archivo=TEXT))
QUARANTINED_RECORDS = Table(
    "cuarentena_archivos", schema(archivo=TEXT, estado=TEXT, fuente=TEXT, registro=TEXT)
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_HIDDEN_FILE_PATTERN = re.compile(
    r"(?s)(?!_(common_)?metadata)(\..*|_[^=]*|.*\._COPYING_)"
)


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in the folder as a row of name (``archivo``) and content (``contenido``)."""
    visible_files = spark.read.load(folder, "binaryFile").select(
        *_name_and_content_columns()
    )
    return visible_files.union(
        read_skipped_files(spark, folder, list_skipped_files(spark, folder))
    )


def stream_drop_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the files visible to Spark's file source, passing ``options`` to that source.

    By default, Spark launches a listing task per file in a batch and a read task per few files, so
    task overhead dominates for small files. Both stages are capped at the shuffle parallelism
    instead. Listing parallelism is a session config, which is set here unless already configured.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, parallelism)
    files = spark.readStream.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    return files.select(
        *_name_and_content_columns(), build_origin_column("path", F.lit(0))
    ).coalesce(parallelism)


def _name_and_content_columns() -> tuple[Column, Column]:
    return F.substring_index("path", "/", -1).alias("archivo"), F.col("content").alias(
        "contenido"
    )


def list_hidden_files(spark: SparkSession, folder: str) -> set[str]:
    """List the hidden files, which Spark excludes from its file listing."""
    return set(
        Folder(spark, folder).sizes(
            lambda names: filter(_HIDDEN_FILE_PATTERN.fullmatch, names)
        )
    )


def list_skipped_files(
    spark: SparkSession, folder: str, processed_files: DataFrame | None = None
) -> set[str]:
    """List the empty and hidden files, which Spark's readers skip.

    Files in the ``archivo`` column of ``processed_files`` are excluded before sizes are fetched.
    """

    def filter_unprocessed(names: list[str]) -> list[str]:
        if processed_files is None:
            return names
        listed_files = spark.createDataFrame(
            zip(names), schema(archivo=TEXT), verifySchema=False
        )
        unprocessed_files = listed_files.join(
            processed_files.select("archivo").hint("merge"), "archivo", "left_anti"
        )
        return [name for (name,) in unprocessed_files.collect()]

    sizes = Folder(spark, folder).sizes(filter_unprocessed)
    return {
        name
        for name, size in sizes.items()
        if not size or _HIDDEN_FILE_PATTERN.fullmatch(name)
    }


def read_skipped_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> DataFrame:
    """Read a small set of files on the driver, with the same schema as ``read_drop_folder``.

    A hidden file without a ``.csv`` extension is a marker or an in-progress upload. It is given
    empty content, so it is quarantined and its rows aren't counted twice after the final rename.
    """
    drop_folder = Folder(spark, folder)
    rows = [
        (name, drop_folder.read(name) if name.lower().endswith(".csv") else b"")
        for name in names
    ]
    return spark.createDataFrame(rows, schema(archivo=TEXT, contenido=BYTES))


def split_into_records(files: DataFrame) -> DataFrame:
    """Add each file's raw records (``registros``) and header column names (``cabecera``)."""
    text = F.decode("contenido", ENCODING)
    header = F.transform(
        split_csv_fields(F.get("registros", 0)), lambda name: unquoted(name)
    )
    return files.withColumn("registros", split_csv_records(text)).withColumn(
        "cabecera", header
    )


def parse_files(files: DataFrame, pad_short: bool = False) -> DataFrame:
    """Parse files into one row per record, or a single row if header-only or of unknown layout.

    ``estado`` holds the parse status, and ``registro`` the raw text of a malformed record or unknown
    header. With ``pad_short``, records with too few fields are null-padded, not marked malformed.
    """
    has_known_header = F.col("fuente").isNotNull()
    records = F.col("registros")
    output_records = F.when(
        has_known_header, F.slice(records, 2, F.size(records))
    ).otherwise(F.slice(records, 1, 1))
    status = (
        F.when(~has_known_header, UNKNOWN_HEADER)
        .when(F.col("registro").isNull(), HEADER_ONLY)
        .when(F.size("campos") == len(exports.FIELDS), WELL_FORMED)
        .when((F.size("campos") < len(exports.FIELDS)) & pad_short, PADDED)
        .otherwise(MALFORMED)
    )
    field_columns = {
        name: F.when(is_usable(), unquoted(F.get("campos", position)))
        for position, name in enumerate(exports.FIELDS)
    }
    rejected_record = F.when(is_rejected(), F.col("registro")).alias("registro")
    return (
        split_into_records(files)
        .withColumn("fuente", _detect_source(F.col("cabecera")))
        .select("archivo", "fuente", F.explode_outer(output_records).alias("registro"))
        .withColumn("campos", split_csv_fields(F.col("registro")))
        .withColumn("estado", status)
        .withColumns(field_columns)
        .transform(exports.typed)
        .select(
            "archivo", "estado", *exports.COMMON_COLUMNS, "original", rejected_record
        )
    )


def is_usable() -> Column:
    return F.col("estado").isin(WELL_FORMED, PADDED)


def is_rejected() -> Column:
    return F.col("estado").isin(MALFORMED, UNKNOWN_HEADER)


def _detect_source(header: Column) -> Column:
    return F.coalesce(
        *(
            F.when(header == F.lit(x.csv_schema.fieldNames()), x.source)
            for x in exports.LAYOUTS
        )
    )


def ingest_files(staging: TableStore, files: DataFrame) -> tuple[int, int]:
    """Append valid rows to staging and rejected records to quarantine, and return both counts."""
    parsed = materialize(parse_files(files).drop("original"), "records")
    staged_count, quarantined_count = run_concurrently(
        staging.spark,
        lambda: staging.append(INGESTED_ROWS, parsed.where(is_usable())),
        lambda: staging.append(QUARANTINED_RECORDS, parsed.where(is_rejected())),
    )
    return staged_count, quarantined_count
