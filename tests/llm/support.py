"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wu ña".split()

# Internal and output column names of the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "id text_hash row_key node bucket group start length score spans kept n_links".split()


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic and different for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).withColumns(extra_columns).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls, empty, blank and very long texts, and duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, prose(9004, 60)),
        (None, None),
        (9005, prose(9005, 40_000)),
        (9006, prose(9006, 60)),
        (9006, prose(9007, 60)),
        (9008, prose(9008, 60)),
        (9008, prose(9008, 60)),
        (-(2**62), "🙂 漢字 \x00 é"),
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted((tuple(row) for row in rows), key=repr)


def expected_component_ids(ids: list, adjacency: list[list[int]]) -> list:
    """Return the smallest id in each row's connected component. ``adjacency`` holds row indices."""
    component_ids = {}
    for start in range(len(ids)):
        visited, stack = {start}, [] if start in component_ids else [start]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        min_id = min(
            (ids[node] for node in visited if ids[node] is not None), default=None
        )
        component_ids = dict.fromkeys(visited, min_id) | component_ids
    return [component_ids[node] for node in range(len(ids))]
