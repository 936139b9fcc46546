"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Documents are randomly assigned to groups
of bounded size, and each group is packed independently, so packing takes one shuffle at any scale::

    build_sequences(pack(tokenize_into_pieces(docs, tokenizer_file)))
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    binary_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
)
from tillhouse.llm.runtime import Columns, map_partitions, ship_package, select_texts
from tillhouse.llm.vocabularies import text_encoder

SEQUENCE_LENGTH = 2048
ID_BYTES = 4

_PIECES_SCHEMA = (
    "id long, group long, start long, length long, doc_tokens long, ids binary"
)
_POSITION_COLUMNS = ("sequence_id", "offset")
_ENCODE_BATCH_BYTES = 8 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    group_docs: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into full sequences and a remainder.

    Each piece has the document's id, its random ``group`` of about ``group_docs`` documents,
    ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids`` encoded as
    little-endian uint32. A null or empty text yields only ``end_id``. Every row is treated as a
    document, even if it has a null id or is a duplicate.
    """
    n_groups = max(1, -(-docs.count() // group_docs))

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        key_counts = Counter()
        for batch in batches:
            ids = text_encoder(tokenizer_file).encode(batch["text"])
            ids_with_eos = np.insert(
                ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:], end_id
            )
            doc_tokens = list_lengths(ids) + 1
            n_pieces = -(-doc_tokens // sequence_length)
            doc_idx = parent_indices(n_pieces)
            start = (
                np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            ) * sequence_length
            length = np.minimum(doc_tokens[doc_idx] - start, sequence_length)
            group = np.array(
                [
                    _deterministic_random(key, key_counts) % n_groups
                    for key in batch["key"].to_pylist()
                ]
            )
            yield {
                "id": batch["id"].take(doc_idx),
                "group": group[doc_idx],
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": binary_array(
                    np.asarray(ids_with_eos, "<u4"),
                    lengths_to_offsets(length) * ID_BYTES,
                ),
            }

    key = F.xxhash64("id", "text_hash", F.lit(seed)).alias("key")
    texts = select_texts(docs, id_col, text_col).select("id", "text", key)
    pieces = map_partitions(
        texts, tokenize_partition, _PIECES_SCHEMA, _ENCODE_BATCH_BYTES
    )
    return pieces.withColumnRenamed("id", id_col)


def _deterministic_random(key: int, key_counts: Counter) -> int:
    """Return a pseudorandom number for a document, salting duplicate rows to avoid group skew.

    A retried task produces the same values regardless of row order.
    """
    key_counts[key] += 1
    if key_counts[key] == 1:
        return key
    return xxh3_64_intdigest(
        f"{key} {key_counts[key]} {TaskContext.get().partitionId()}".encode()
    )


def pack(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    Requires the ``group`` and ``length`` columns and passes all others through, so drop ``ids``
    first if only the packing plan is needed. Pieces of equal length are ordered by their other
    columns.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop(*_POSITION_COLUMNS)
    output_schema = StructType(
        [*pieces.schema, *(StructField(name, LongType()) for name in _POSITION_COLUMNS)]
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [
            (f.name, "ascending")
            for f in group.schema
            if not pa.types.is_nested(f.type)
        ]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        bins = CapacityTree(len(group), sequence_length)
        positions = np.array(
            [bins.place(length) for length in group["length"].to_pylist()]
        )
        sequence_ids = (group["group"][0].as_py() << 32) + positions[:, 0]
        return pa.table(
            [*group.columns, sequence_ids, positions[:, 1]], names=output_schema.names
        )

    return pieces.groupBy("group").applyInArrow(pack_group, output_schema)


class CapacityTree:
    """A tournament tree over bins: each node holds the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits. Return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin of {self._capacity} has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        position = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return position


def build_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``n_tokens``, ``piece_lengths`` for attention masks, and ``ids``.

    The ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, sequence_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.length").alias("piece_lengths"),
            F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        )
    )
