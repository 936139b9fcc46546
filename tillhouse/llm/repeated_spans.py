"""Exact substring deduplication using a partitioned suffix array and longest previous factors.

A *window* is the ``min_bytes`` bytes at a given position. It duplicates earlier text if the longest
previous factor (LPF) of its suffix is at least that long. A single suffix array would be many times
the size of the corpus, so it is built in buckets, with all occurrences of a window in one bucket:

1. A window's *anchor* (minimizer) depends only on its bytes, and the text at the anchor is hashed
   to get its bucket. Adjacent windows usually share an anchor and are shuffled as one *segment*.
2. Identical segments would produce identical runs of suffixes, so they are deduplicated on 128 bits
   of hash before the shuffle, keeping the first. A segment left alone in its bucket has no other
   matches.
3. Bytes are fetched only for the remaining segments. An oversized bucket is split using longer
   substrings around the anchor, down to single windows if necessary.
4. Each task sorts the suffixes of complete buckets and keeps windows with an LPF below ``min_bytes``.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm import arrays
from tillhouse.llm.runtime import (
    Columns,
    map_batches,
    map_groups,
    row_key,
    stored,
    materialize_with_metrics,
    select_texts,
    working_space,
)
from tillhouse.llm.suffix_order import (
    find_anchors,
    longest_previous_factors,
    suffix_array,
)
from tillhouse.operators.joins import skew_join

_RUN_COLUMNS = ("id", "text_hash", "start", "windows")
_RUNS_SCHEMA = "id long, text_hash long, start int, windows int"
_SEGMENTS_SCHEMA = f"bucket long, content long, {_RUNS_SCHEMA}, anchor int"
_CLEANED_SCHEMA = (
    "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)
_DIVISIONS = 12
_SORT_BATCH_SIZE = 8192


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_segments: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurred earlier.

    If ``keep_first`` is false, the first occurrence is also removed. Matches are found in the
    original input and never cross document boundaries, but may overlap or be in the same document.
    Each input row produces one row with its id, ``n_bytes``, the maximal ``removed`` byte ranges
    and the ``kept`` bytes, which may contain partial characters. ``bucket_segments`` bounds memory
    per task and does not affect the result.

    Documents are ordered by id, nulls first, with ties broken by text hash. Rows with the same id
    and text are duplicates but share a position, so with ``keep_first`` neither counts as the later
    occurrence. Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged.
    """
    texts = select_texts(docs, id_col, text_col)
    with working_space(docs.sparkSession, "new-windows") as save_result:
        runs = _find_unique_windows(texts, min_bytes, keep_first, bucket_segments)
        runs_agg = F.collect_list(F.struct("start", "windows")).alias("runs")
        runs_by_text = save_result(
            runs.groupBy("text_hash", "id").agg(runs_agg).select(row_key(), "runs")
        )

    def remove_repeats(batch: pa.RecordBatch) -> Columns:
        return _remove_repeated_bytes(batch, min_bytes)

    texts_with_runs = texts.select(row_key(), "id", "text").join(
        runs_by_text, "row_key", "left"
    )
    cleaned = map_batches(
        texts_with_runs.drop("row_key"), remove_repeats, _CLEANED_SCHEMA
    )
    return cleaned.withColumnRenamed("id", id_col)


def _find_unique_windows(
    texts: DataFrame, window_size: int, keep_first: bool, bucket_limit: int
) -> DataFrame:
    """Return runs of non-duplicate windows. A run with a negative count cancels a matching run."""
    search_width = max(1, 2 * window_size // 3)

    def find_segments(batch: pa.RecordBatch) -> Columns:
        return _split_into_segments(batch, window_size, search_width)

    segments = map_batches(texts, find_segments, _SEGMENTS_SCHEMA).withColumn(
        "copies", F.lit(1)
    )
    distinct = stored(_deduplicate_segments(segments).drop("content"), "distinct")
    is_oversized = F.col("bucket_size") > bucket_limit
    max_bucket_size = F.max("bucket_size")
    candidate_metadata = stored(_with_bucket_size(distinct, at_least=2), "wanted")
    candidates, metrics = materialize_with_metrics(
        _with_content(candidate_metadata, texts, window_size),
        "shared",
        most=max_bucket_size,
    )

    levels = [candidates]
    while (metrics["most"] or 0) > bucket_limit and search_width > 1:
        search_width = -(-search_width // _DIVISIONS)
        subdivided = stored(
            _deduplicate_segments(
                _subdivide_segments(
                    levels[-1].where(is_oversized), window_size, search_width
                )
            ),
            "divided",
        )
        subdivided, metrics = materialize_with_metrics(
            _with_bucket_size(subdivided), "sized", most=max_bucket_size
        )
        levels[-1:] = levels[-1].where(~is_oversized), subdivided

    # Most buckets hold a single segment. Emitting all segments and retracting the few in shared
    # buckets avoids a second join on the full segment table.
    can_keep = F.lit(keep_first) | (F.col("copies") == 1)
    retractions = candidates.where(can_keep).withColumn("windows", -F.col("windows"))
    unmatched = _find_unmatched_windows(
        reduce(DataFrame.unionByName, levels), window_size, keep_first
    )
    parts = distinct.where(can_keep), retractions, unmatched
    return reduce(DataFrame.union, (part.select(*_RUN_COLUMNS) for part in parts))


def _split_into_segments(
    batch: pa.RecordBatch, window_size: int, search_width: int
) -> Columns:
    """Split each text's windows into runs sharing an anchor, given relative to the run's start."""
    data, offsets = arrays.byte_view(batch["text"])
    key_length = window_size - search_width + 1
    window_anchors = find_anchors(data, search_width, gram=min(key_length, 8))
    windows_end = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    boundaries = np.unique(
        np.concatenate(
            (np.flatnonzero(np.diff(window_anchors)) + 1, offsets, windows_end)
        )
    )
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < windows_end[doc_idx]
    starts = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    doc_idx = doc_idx[in_bounds]
    anchors = window_anchors[starts]
    return {
        "bucket": _hash_slices(data, anchors, anchors + key_length),
        "content": _hash_slices(data, starts, starts + window_counts + window_size - 1),
        "id": batch["id"].take(doc_idx),
        "text_hash": batch["text_hash"].take(doc_idx),
        "start": starts - offsets[doc_idx],
        "windows": window_counts,
        "anchor": anchors - starts,
    }


def _iter_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    raw = data.tobytes()
    return (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, _iter_slices(data, starts, ends))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct segment, with its total count in ``copies``."""
    first = F.min(F.struct(*_RUN_COLUMNS, "anchor")).alias("first")
    return (
        segments.groupBy("bucket", "content")
        .agg(first, F.sum("copies").alias("copies"))
        .select("bucket", "content", "first.*", "copies")
    )


def _with_bucket_size(segments: DataFrame, at_least: int = 1) -> DataFrame:
    sizes = segments.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return skew_join(
        segments, sizes.where(F.col("bucket_size") >= at_least), ["bucket"]
    )


def _with_content(segments: DataFrame, texts: DataFrame, window_size: int) -> DataFrame:
    """Add each segment's bytes as ``content``. Segments are grouped so each text is joined once."""
    segments_agg = F.collect_list(F.struct(*segments.columns)).alias("segments")
    segments_by_text = (
        segments.groupBy("text_hash", "id")
        .agg(segments_agg)
        .select(row_key(), "segments")
    )
    sources = texts.select(row_key(), F.col("text").cast("binary")).dropDuplicates(
        ["row_key"]
    )

    def fetch_bytes(batch: pa.RecordBatch) -> Columns:
        flattened = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        data, offsets = arrays.byte_view(batch["text"])
        starts = np.repeat(offsets[:-1], arrays.list_lengths(batch["segments"]))
        starts += flattened["start"].to_numpy()
        content = _iter_slices(
            data, starts, starts + flattened["windows"].to_numpy() + window_size - 1
        )
        return dict(
            zip(flattened.column_names, flattened.columns), content=list(content)
        )

    schema = f"{segments.schema.toNullable().toDDL()}, content binary"
    return map_batches(
        sources.join(segments_by_text, "row_key").drop("row_key"), fetch_bytes, schema
    )


def _subdivide_segments(
    segments: DataFrame, window_size: int, search_width: int
) -> DataFrame:
    """Split segments every ``search_width`` anchor offsets and rebucket by the shared substring."""
    anchor, part = F.col("anchor"), F.col("part")
    parts = F.sequence(
        F.floor((anchor - F.col("windows") + 1) / search_width),
        F.floor(anchor / search_width),
    )
    key_start = (anchor - part * search_width).cast("int")
    first_window = F.greatest(key_start - search_width + 1, F.lit(0))
    window_count = F.least(key_start + 1, F.col("windows")) - first_window
    key_bytes = F.substring("content", key_start + 1, window_size - search_width + 1)
    return segments.withColumn("part", F.explode(parts)).withColumns(
        {
            "bucket": F.xxhash64("bucket", part, key_bytes),
            "content": F.substring(
                "content", first_window + 1, window_count + window_size - 1
            ),
            "start": F.col("start") + first_window,
            "windows": window_count,
            "anchor": anchor - first_window,
        }
    )


def _find_unmatched_windows(
    segments: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    """Sort the suffixes in each bucket and return the runs of windows with no full-length match."""

    def sort_suffixes(
        batch: pa.RecordBatch, bucket_offsets: np.ndarray
    ) -> Iterator[Columns]:
        chunk_ids = (
            arrays.lengths_to_offsets(batch["windows"].to_numpy())[bucket_offsets[:-1]]
            // _SORT_BATCH_SIZE
        )
        for start, end in pairwise(
            [*bucket_offsets[np.unique(chunk_ids, return_index=True)[1]], len(batch)]
        ):
            yield _find_unmatched_runs(
                batch.slice(start, end - start), window_size, keep_first
            )

    projected = segments.select("bucket", *_RUN_COLUMNS, "copies", "content")
    return map_groups(projected, ["bucket", *_RUN_COLUMNS], sort_suffixes, _RUNS_SCHEMA)


def _find_unmatched_runs(
    segments: pa.RecordBatch, window_size: int, keep_first: bool
) -> Columns:
    """Return the runs of unmatched windows in a batch of complete buckets.

    A bucket's segments are in corpus order, so a window's index serves as its position.
    """
    data, offsets = arrays.byte_view(segments["content"])
    window_counts = segments["windows"].to_numpy()
    starts = arrays.expand_ranges(offsets[:-1], window_counts)
    segment_idx = arrays.parent_indices(window_counts)
    order, lcp = suffix_array(data, starts, window_size)
    is_unmatched = np.empty(len(order), bool)
    is_unmatched[order] = longest_previous_factors(order, lcp) < window_size
    if not keep_first:
        is_unmatched[order] &= longest_previous_factors(-order, lcp) < window_size
        is_unmatched &= segments["copies"].to_numpy()[segment_idx] == 1

    continues_run = (
        is_unmatched[1:] & is_unmatched[:-1] & (segment_idx[1:] == segment_idx[:-1])
    )
    first = np.flatnonzero(is_unmatched & ~np.concatenate(([False], continues_run)))
    last = np.flatnonzero(is_unmatched & ~np.concatenate((continues_run, [False])))
    run_segment_idx = segment_idx[first]
    return {
        "id": segments["id"].take(run_segment_idx),
        "text_hash": segments["text_hash"].take(run_segment_idx),
        "start": segments["start"].to_numpy()[run_segment_idx]
        + starts[first]
        - offsets[run_segment_idx],
        "windows": last - first + 1,
    }


def _remove_repeated_bytes(batch: pa.RecordBatch, window_size: int) -> Columns:
    """Remove the bytes of every window outside a text's runs of non-duplicate windows."""
    data, offsets = arrays.byte_view(batch["text"])
    sizes, n_docs = np.diff(offsets), len(batch)
    doc_starts = offsets[:-1] + np.arange(
        n_docs
    )  # Pad so ranges in adjacent texts don't merge.
    run_starts, window_counts = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    run_starts = run_starts + np.repeat(doc_starts, arrays.list_lengths(batch["runs"]))
    starts, ends = _positive_ranges(
        np.concatenate((doc_starts, run_starts)),
        np.concatenate(
            (
                doc_starts + np.maximum(sizes - window_size + 1, 0),
                run_starts + np.abs(window_counts),
            )
        ),
        np.concatenate((np.ones(n_docs), -np.sign(window_counts))),
    )
    starts, ends = _positive_ranges(
        starts, ends + window_size - 1, np.ones(len(starts))
    )

    doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    boundaries = np.concatenate(
        ([0], np.column_stack((starts - doc_idx, ends - doc_idx)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_sizes = sizes - np.bincount(doc_idx, ends - starts, n_docs).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts[doc_idx], ends - doc_starts[doc_idx]], ["start", "end"]
    )
    return {
        "id": batch["id"],
        "n_bytes": sizes,
        "removed": arrays.list_array(spans, np.bincount(doc_idx, minlength=n_docs)),
        "kept": arrays.binary_array(
            data[keep_mask], arrays.lengths_to_offsets(kept_sizes)
        ),
    }


def _positive_ranges(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges where the total weight of the input ranges is positive."""
    points, point_idx = np.unique(np.concatenate((starts, ends)), return_inverse=True)
    is_positive = (
        np.cumsum(np.bincount(point_idx, np.concatenate((weights, -weights)))) > 0
    )
    boundaries = points[np.diff(is_positive, prepend=False)]
    return boundaries[::2], boundaries[1::2]
