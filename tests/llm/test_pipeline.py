"""Tests for the corpus pipeline. The insults and email address are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_df, sort_rows, edge_case_documents, prose
from tillhouse.llm.packing import build_sequences
from tillhouse.llm.queries import PACKING_VOCABULARY
from tillhouse.llm.runtime import stored
from tillhouse.llm.vocabularies import vocabulary_file

TEXT, ID = pa.string(), pa.int64()


def write_tables(spark, output_dir, rows, benchmark_items, labels):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    tables = {
        "documents": create_df(
            spark, rows, doc_id=ID, text=TEXT, lang=TEXT, source=TEXT, n_chars=ID
        ),
        "benchmark": create_df(spark, benchmark_items, item_id=ID, text=TEXT),
        "labels": create_df(spark, labels, doc_id=ID, toxic=pa.int32()),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    benchmark_text = prose(700, 25)
    clean = [(i, prose(i, 120)) for i in range(150)]
    toxic = [
        (200 + i, f"{prose(200 + i, 60)} you stupid, worthless idiot")
        for i in range(20)
    ]
    duplicates = [(300, clean[0][1]), (301, f"{clean[1][1]} more")]
    contaminated_row = (400, f"{prose(400, 300)} {benchmark_text}")
    pii_row = (500, f"{prose(500, 50)} jo@example.org")
    rows = [
        *clean,
        *toxic,
        *duplicates,
        contaminated_row,
        pii_row,
        *edge_case_documents(),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in (clean + toxic)[::2]] + [
        (None, 1),
        (3, None),
    ]
    docs_df = write_tables(spark, tmp_path, rows, [(1, benchmark_text)], labels)

    edge_case_duplicates = [
        (9002, ""),
        (9003, " \n\t "),
        (None, None),
        (9008, prose(9008, 60)),
    ]
    redacted_row = (500, f"{prose(500, 50)} [EMAIL]")
    expected_changes = [
        (toxic, []),
        (duplicates + edge_case_duplicates, []),
        ([contaminated_row], []),
        ([pii_row], [redacted_row]),
    ]
    for (name, stage), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        for row in removed_rows:
            rows.remove(row)
        rows += added_rows
        assert docs_df.dtypes == input_df.dtypes
        assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(
            rows
        ), name
    assert docs_df.where("doc_id = 500").first().n_chars == len(redacted_row[1])

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).where(
        "start = 0"
    )
    assert sort_rows(pieces_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in rows
    )


def test_redacted_sequences_can_be_built_from_pipeline_output_alone(spark, tmp_path):
    texts = {1: prose(1, 3000), 2: prose(2, 40), 3: f"{prose(3, 50)} jo@example.org"}
    write_tables(spark, tmp_path, texts.items(), [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed_df).collect()
    }

    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for piece in packed_df.orderBy("start").collect():
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(token_ids) == piece.ids_crc32
        token_ids_by_doc[piece.doc_id] += token_ids.tolist()
    texts[3] = f"{prose(3, 50)} [EMAIL]"
    tokenizer = Tokenizer.from_file(vocabulary_file(PACKING_VOCABULARY))
    for doc_id, text in texts.items():
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], 0), ([(1, None), (2, "one"), (3, "One")], 2)]
)
def test_pipeline_handles_empty_and_small_tables(spark, tmp_path, rows, pieces):
    write_tables(spark, tmp_path, rows, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces
