"""Queries that run the corpus operators with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing
from tillhouse.llm.archives.reader import read_index, read_records, with_originals
from tillhouse.llm.archives.warc import payload_digest
from tillhouse.llm.archives.writer import archive_pages
from tillhouse.llm.decontamination import Benchmark, detect_contamination
from tillhouse.llm.embedding_dedup import embedding_components
from tillhouse.llm.extraction.labeller import BlockLabeller
from tillhouse.llm.jaccard_join import jaccard_classes
from tillhouse.llm.pii.candidates import KINDS
from tillhouse.llm.pii.detector import default_detector
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.runtime import stored, working_space
from tillhouse.llm.token_counts import attribute_tokens, split_paragraphs
from tillhouse.llm.toxicity.classifier import ToxicityClassifier
from tillhouse.llm.vocabularies import vocabulary_file
from tillhouse.sources.scratch import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its connected component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per paragraph, assigning a token on a boundary to the one it overlaps most."""
    docs = read_table(spark, data_dir, "documents")
    return attribute_tokens(
        docs, split_paragraphs("text"), vocabulary_file(COUNTING_VOCABULARY)
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return per-document statistics."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return detect_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        (F.size("items") > 0).alias("contaminated"),
        F.size("items").cast("long").alias("n_items"),
        F.coalesce(F.array_max("items.containment"), F.lit(0.0)).alias(
            "max_containment"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of the base spans."""
    detected_spans = default_detector(spark).spans(F.col("text")).alias("found")
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(_filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", detected_spans)
        .select(
            "doc_id",
            *map(count_base_spans, ("email", "ip", "card", "phone")),
            F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
            _format_spans(F.col("found")).alias("spans"),
        )
    )


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by kind and then by start."""
    by_kind = F.concat(*(_filter_by_kind(spans, kind) for kind in KINDS))
    formatted = F.transform(
        by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches and cluster at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read them back, and return each record's type, payload size and digest.

    Size and digest are computed from the bytes read. Revisit records use their original response.
    """
    pages = read_table(spark, data_dir, "pages")
    size = F.length("payload").cast("long").alias("payload_bytes")
    payload_summary = F.struct(
        size, payload_digest(F.col("payload")).alias("payload_digest")
    )
    with working_space(spark, "archived-pages") as save_result:
        packages = archive_pages(pages, new_scratch_path(spark, "archive"))
        records = read_records(read_index(packages)).select(
            "page_id",
            "record_id",
            "record_type",
            "refers_to",
            payload_summary.alias("payload"),
        )
        return save_result(
            with_originals(stored(records, "records"), "page_id", "payload")
            .withColumn("payload", F.coalesce("original.payload", "payload"))
            .withColumn("refers_to", F.col("original.page_id"))
            .select("page_id", "payload.*", "record_type", "refers_to")
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a classifier on ``docs`` with 20% of the labels held out and return its score column."""
    return ToxicityClassifier.fit(docs, labels.where(~_is_held_out())).score(
        docs["text"]
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed document pieces, with a checksum in place of their token ids."""
    pieces = packing.tokenize_into_pieces(docs, vocabulary_file(PACKING_VOCABULARY))
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select(
        "group", "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return packing.pack(piece_metadata).drop("group")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the ``packing_plan`` columns plus token ``ids`` for ``packing.build_sequences``."""
    packed = packing.pack(
        packing.tokenize_into_pieces(docs, vocabulary_file(PACKING_VOCABULARY))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    text = BlockLabeller.fit(pages).main_text(F.col("html")).alias("text")
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
