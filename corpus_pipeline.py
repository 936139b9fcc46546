"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. Null and empty texts pass the filters and are treated as
duplicates of each other, and empty input yields empty output. Part of ``tillhouse.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import Benchmark, drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.pii.detector import default_detector
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    packed_pieces,
    read_table,
    toxicity_score,
)
from tillhouse.llm.runtime import working_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    return docs.where(
        toxicity_score(docs, read_table(spark, sf_dir, "labels")) < TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    redacted_df = docs.withColumn(
        "text", default_detector(spark).redacted(F.col("text"))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per piece with its ids.

    ``packing.build_sequences`` can assemble one row per sequence from this output alone.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with working_space(spark, "corpus") as materialize_result:
        for name, stage in STAGES:
            with working_space(spark, name) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(docs)
