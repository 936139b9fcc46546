import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, sort_rows, edge_case_documents, prose
from tillhouse.llm import queries
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.suffix_order import longest_previous_factors, suffix_array


def brute_force_span_removal(rows, min_bytes, keep_first):
    """Yield ``(doc_id, n_bytes, removed ranges, kept bytes)`` by checking every sliding window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + min_bytes] for _, t in texts for i in range(len(t) - min_bytes + 1)
    )
    seen = set()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            window = text[i : i + min_bytes]
            if window_counts[window] > 1:
                if window in seen or not keep_first:
                    removal_mask[i : i + min_bytes] = b"\1" * min_bytes
                seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def run_span_removal(spark, rows, **options):
    result = remove_repeated_spans(documents(spark, rows), **options).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], r.kept) for r in result
    )


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, depth):
    prefixes = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    order, lcp = suffix_array(
        np.frombuffer(text.encode(), np.uint8), np.arange(len(prefixes)), depth
    )
    expected = [
        max([0, *(len(commonprefix([prefixes[i], p])) for p in prefixes[:i])])
        for i in order
    ]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert longest_previous_factors(order, lcp).tolist() == expected


def test_keeps_first_occurrence_and_ignores_matches_below_min_bytes(spark):
    passage = prose(1, 100).encode("ascii", "ignore")[:200].decode()
    rows = [(2, f"<{passage}>"), (1, f"[[{passage}]"), (3, f"({passage[:199]})")]
    assert run_span_removal(spark, rows) == [
        (1, 203, [], rows[1][1].encode()),
        (2, 202, [(1, 201)], b"<>"),
        (3, 201, [], rows[2][1].encode()),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_buckets_preserves_result(spark, cluster_like, keep_first):
    rng, passage = random.Random(5), prose(0, 9)
    rows = [(i, f"{prose(i, 6)} {passage} {prose(-i - 500, 6)}") for i in range(1, 40)]
    rows += [(100 + i, "".join(rng.choices("ab", [9, 1], k=150))) for i in range(30)]
    rows += [(200, "x" * 500), (201, "xyz" * 200), (202, rows[0][1]), (203, "é" * 20)]
    actual = run_span_removal(
        spark, rows, min_bytes=40, keep_first=keep_first, bucket_segments=3
    )
    assert actual == sort_rows(brute_force_span_removal(rows, 40, keep_first))


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(3, 40)
    rows = [(1, text[:150]), (2, text[150:300]), (3, text)]
    assert [
        removed for _, _, removed, _ in run_span_removal(spark, rows, keep_first=False)
    ] == [[], [], []]


def test_handles_edge_case_rows(spark):
    rows = edge_case_documents()
    assert run_span_removal(spark, rows, keep_first=False) == sort_rows(
        brute_force_span_removal(rows, 200, False)
    )
    assert not any(
        removed for _, _, removed, _ in run_span_removal(spark, rows, keep_first=True)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_tables_and_null_text(spark, rows):
    assert run_span_removal(spark, rows) == sort_rows(
        brute_force_span_removal(rows, 200, True)
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed, kept_bytes in brute_force_span_removal(
            docs, 200, keep_first=False
        )
    )
    assert sort_rows(
        queries.repeated_span_removal(spark, sample_dir).collect()
    ) == sort_rows(expected)
