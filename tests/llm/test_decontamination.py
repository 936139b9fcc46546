import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    create_df,
    sort_rows,
    edge_case_documents,
    prose,
)
from tillhouse.llm import decontamination, queries, runtime, sql
from tillhouse.llm.decontamination import (
    Benchmark,
    detect_contamination,
    drop_contaminated,
)


def benchmark(spark, items, **options):
    return Benchmark(
        create_df(spark, items, item_id=pa.int64(), text=pa.string()), **options
    )


def held(spark, rows, items, **options):
    results = detect_contamination(
        documents(spark, rows), benchmark(spark, items, **options)
    ).collect()
    return sort_rows(
        (doc_id, [tuple(match) for match in matches]) for doc_id, matches in results
    )


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_contamination(rows, items):
    containment = {
        doc_id: [
            (i, len(shingles(item) & doc_shingles) / len(shingles(item)))
            for i, item in items
        ]
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
    }
    return [
        (doc_id, [s for s in scores if s[1] >= 0.8])
        for doc_id, scores in containment.items()
    ]


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, -1])
def test_partial_overlaps_match_brute_force_across_item_sizes(
    spark, cluster_like, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    items = [
        (i, prose(i, num_words))
        for i, num_words in enumerate([5, 6, 9, 14, 19, 20, 21, 37, 70, 300])
    ]
    rows = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        prefix = words[: round(len(words) * rng.uniform(0.7, 1))]
        rows.append(
            (doc_id, " ".join([prose(1000 + doc_id, rng.choice([0, 3, 900])), *prefix]))
        )
    expected = brute_force_contamination(rows, items)
    assert 0.8 in {containment for _, matches in expected for _, containment in matches}
    assert held(spark, rows, items, spare_hashes=1) == sort_rows(expected)


def test_items_with_shared_template_match_brute_force(spark, cluster_like):
    template = prose(0, 44)
    items = [(i, f"{template} {prose(i, i)}") for i in range(1, 31)]
    rows = [(0, template), (1, prose(0, 30)), (2, " ".join(text for _, text in items))]
    rows += [(100 + i, " ".join(text.split()[i % 15 :])) for i, text in items]
    expected = brute_force_contamination(rows, items)
    assert [len(matches) for _, matches in expected[:3]] == [10, 0, 30]
    assert held(spark, rows, items) == sort_rows(expected)


def test_sketches_exclude_shared_template(spark):
    items = [(i, f"{prose(0, 30)} item{i} {prose(i, 20)}") for i in range(1, 41)]
    sketches = decontamination._build_item_sketches(benchmark(spark, items)).collect()
    assert len(sketches) == len(items)
    assert set(
        Counter(value for item in sketches for value in item.sketch).values()
    ) == {1}


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    item = prose(1, 20)
    reformatted = f"({item.upper().replace(' ', ',\n')})"
    assert held(spark, [(1, reformatted)], [(7, item)]) == [(1, [(7, 1.0)])]


def test_handles_edge_case_items_and_rows(spark):
    long_doc_suffix = " ".join(prose(9005, 40_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, long_doc_suffix),
        (5, "Red Fox"),
        (5, "Red Fox"),
    ]
    items += [(6, prose(9006, 30)), (8, prose(9008, 30))]
    rows = [
        *edge_case_documents(),
        (1, "a red fox ran"),
        (2, "red old fox"),
        (None, "red fox"),
    ]
    actual = held(spark, rows, items)
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1]] == sort_rows(
        [(1, [(5, 1.0)]), (None, [(5, 1.0)]), (9005, [(None, 1.0)]), (9006, [(6, 1.0)])]
        + [(9008, [(8, 1.0)])] * 2
    )
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(rows) - 6)


def test_handles_empty_tables(spark):
    assert held(spark, [], [(1, prose(1, 20))]) == []
    assert held(spark, [(1, prose(1, 20))], []) == [(1, [])]


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.execute(sql.BENCHMARK_CONTAMINATION).fetchall()
    assert any(contaminated for _, contaminated, _, _ in expected)
    assert sort_rows(
        queries.benchmark_contamination(spark, sample_dir).collect()
    ) == sort_rows(expected)
