"""Token counts per field or section, computed by encoding the whole document once.

Encoding sections separately yields different tokens from those a model sees, and counts that don't
sum to the document total. Instead, each token's character span is joined to the sections it
overlaps, and an explicit rule assigns tokens that cross a boundary. The join runs within the task,
so there is no shuffle.
"""

from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    byte_view,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
)
from tillhouse.llm.runtime import Columns, map_batches, or_empty
from tillhouse.llm.vocabularies import ByteEncoder, byte_encoder

_COUNTS_SCHEMA = (
    "id long, section_no int, section string, start long, end long, n_tokens long, "
    "n_crossing long, token_share double, doc_tokens long"
)


class BoundaryRule(StrEnum):
    """Rule for assigning a token that overlaps multiple sections."""

    FIRST_CHARACTER = "first_character"
    LAST_CHARACTER = "last_character"
    MOST_CHARACTERS = "most_characters"  # Ties go to the earliest section.


def split_paragraphs(text_col: str) -> Column:
    """Split text into one section per line, keeping trailing newlines: ``lead``, then ``body``."""
    lines = F.regexp_extract_all(or_empty(F.col(text_col)), F.lit(r"[^\n]+\n*|\n+"), 0)
    return F.transform(
        lines, lambda line, i: _section(F.when(i == 0, "lead").otherwise("body"), line)
    )


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column. Each separator belongs to the preceding field."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    texts = (
        F.concat(or_empty(F.col(name)), F.lit(suffix))
        for name, suffix in zip(columns, suffixes)
    )
    return F.array(*(_section(F.lit(name), text) for name, text in zip(columns, texts)))


def _section(name: Column, text: Column) -> Column:
    return F.struct(name.cast("string").alias("name"), or_empty(text).alias("text"))


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    rank_file: str,
    *,
    rule: BoundaryRule = BoundaryRule.MOST_CHARACTERS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per document section, with its token counts.

    ``sections`` is an array of ``(name, text)`` whose texts concatenate to the document; see
    ``split_paragraphs`` and ``fields``. ``start`` and ``end`` (exclusive) are code point offsets.
    ``n_tokens`` follows ``rule``, while ``token_share`` prorates each token by character overlap.
    Both sum to ``doc_tokens``. ``n_crossing`` counts the tokens shared with another section.

    An empty or null section has no tokens. A document without sections, such as an empty or null
    text, gets one unnamed empty section. Rows with a null or duplicate id are counted like any
    other.
    """
    rule = BoundaryRule(rule)

    def count_section_tokens(batch: pa.RecordBatch) -> Columns:
        section_counts = list_lengths(batch["sections"])
        names, texts = batch["sections"].flatten().flatten()
        doc_offsets = lengths_to_offsets(section_counts)
        doc_idx = parent_indices(section_counts)
        bounds = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        data, byte_offsets = byte_view(texts)
        starts, ends, doc_tokens = _token_spans(
            byte_encoder(rank_file), data, byte_offsets[doc_offsets]
        )
        return {
            "id": batch["id"].take(doc_idx),
            "section_no": np.arange(len(doc_idx)) - doc_offsets[doc_idx],
            "section": names,
            "start": bounds[:-1] - bounds[doc_offsets[doc_idx]],
            "end": bounds[1:] - bounds[doc_offsets[doc_idx]],
            "doc_tokens": doc_tokens[doc_idx],
            **_allocate_tokens(starts, ends, bounds, rule),
        }

    doc_sections = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(sections, lambda s: _section(s["name"], s["text"])).alias("given"),
    )
    placeholder = F.array(_section(F.lit(None), F.lit("")))
    filled_sections = (
        F.when(F.size("given") > 0, F.col("given"))
        .otherwise(placeholder)
        .alias("sections")
    )
    counts = map_batches(
        doc_sections.select("id", filled_sections), count_section_tokens, _COUNTS_SCHEMA
    )
    return counts.withColumnRenamed("id", id_col)


def _token_spans(
    encoder: ByteEncoder, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token spans as code point offsets across all documents, and per-document token counts.

    A token that contains only some of a character's bytes spans that whole character.
    """
    token_ids = [
        encoder.encode(text.decode())
        for text in binary_array(data, offsets).to_pylist()
    ]
    token_offsets = lengths_to_offsets(encoder.token_bytes[np.concatenate(token_ids)])
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    counts = np.array([len(ids) for ids in token_ids])
    return (
        cumulative_chars[token_offsets[:-1]] - 1,
        cumulative_chars[token_offsets[1:] - 1],
        counts,
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: BoundaryRule
) -> Columns:
    """Join token spans to the sections delimited by ``bounds`` and count tokens per section."""
    first_section = np.searchsorted(bounds, starts, "right") - 1
    last_section = np.searchsorted(bounds, ends - 1, "right") - 1
    crossing = np.flatnonzero(first_section != last_section)
    sections_spanned = (last_section - first_section + 1)[crossing]
    token = np.repeat(crossing, sections_spanned)
    section = expand_ranges(first_section[crossing], sections_spanned)
    overlap = np.minimum(ends[token], bounds[section + 1])
    overlap -= np.maximum(starts[token], bounds[section])

    match rule:
        case BoundaryRule.FIRST_CHARACTER:
            assigned_sections = first_section[crossing]
        case BoundaryRule.LAST_CHARACTER:
            assigned_sections = last_section[crossing]
        case BoundaryRule.MOST_CHARACTERS:
            assigned_sections = section[
                np.lexsort((section, -overlap, token))[
                    lengths_to_offsets(sections_spanned)[:-1]
                ]
            ]

    def count_by_section(
        sections: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(sections, weights, minlength=len(bounds) - 1)

    contained_counts = count_by_section(first_section[first_section == last_section])
    return {
        "n_tokens": contained_counts + count_by_section(assigned_sections),
        "n_crossing": count_by_section(section[overlap > 0]),
        "token_share": contained_counts
        + count_by_section(section, overlap / (ends - starts)[token]),
    }
