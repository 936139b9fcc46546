import re
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, create_df, sort_rows, edge_case_documents
from tillhouse.llm import queries
from tillhouse.llm.token_counts import (
    BoundaryRule,
    attribute_tokens,
    fields,
    split_paragraphs,
)
from tillhouse.llm.vocabularies import byte_encoder, vocabulary_file

RANKS = vocabulary_file(queries.COUNTING_VOCABULARY)
# Reference tokenizer: the same vocabulary in another library that computes offsets independently.
TOKENIZER = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


def brute_force_token_counts(rows):
    for doc_id, text in rows:
        token_spans = TOKENIZER.encode(text or "", add_special_tokens=False).offsets
        lines = re.findall(r"[^\n]+\n*|\n+", text or "") or [""]
        char_to_line = [line_no for line_no, line in enumerate(lines) for _ in line]
        counts = [0] * len(lines)
        for start, end in token_spans:
            counts[max(char_to_line[start:end], key=char_to_line[start:end].count)] += 1
        for line_no, bounds in enumerate(
            pairwise(accumulate(map(len, lines), initial=0))
        ):
            yield doc_id, line_no, *bounds, counts[line_no], len(token_spans)


def collect_counts(counts_df):
    columns = "doc_id", "section_no", "start", "end", "n_tokens", "doc_tokens"
    return sort_rows(counts_df.select(*columns).collect())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (BoundaryRule.FIRST_CHARACTER, [2, 0, 0, 0]),
        (BoundaryRule.MOST_CHARACTERS, [1, 0, 1, 0]),
        (BoundaryRule.LAST_CHARACTER, [1, 0, 0, 1]),
    ],
)
def test_token_spanning_three_fields_follows_boundary_rule(spark, rule, expected):
    # The two tokens are "The" and " information".
    row = (1, "The in", None, "format", "ion")
    docs_df = create_df(
        spark, [row], doc_id=pa.int64(), **dict.fromkeys("abcd", pa.string())
    )
    actual = attribute_tokens(
        docs_df, fields(*"abcd", separator=""), RANKS, rule=rule
    ).collect()
    assert [r.section for r in actual] == list("abcd")
    assert [r.n_tokens for r in actual] == expected
    assert [r.n_crossing for r in actual] == [1, 0, 1, 1]
    assert [r.token_share for r in actual] == [1.25, 0, 0.5, 0.25]


def test_tie_assigns_token_to_earlier_section(spark):
    docs_df = create_df(
        spark, [(1, "th", "at")], doc_id=pa.int64(), a=pa.string(), b=pa.string()
    )
    actual = attribute_tokens(docs_df, fields("a", "b", separator=""), RANKS).collect()
    assert [r.n_tokens for r in actual] == [1, 0]


@pytest.mark.parametrize("tail", ["", "end"])
def test_encoder_matches_tokenizer_on_long_whitespace_run(tail):
    text = "start" + "\n" * 1_100_000 + f" {tail}"
    assert byte_encoder(RANKS).encode(text).tolist() == TOKENIZER.encode(text).ids


@pytest.mark.parametrize(
    "rows",
    [
        [*edge_case_documents(), (1, "a\n\n \n\nb <|endoftext|> it's\r\n")],
        [(1, None)],
        [],
    ],
    ids=["odd", "null", "empty"],
)
def test_handles_edge_case_rows_and_empty_tables(spark, rows):
    counts_df = attribute_tokens(
        documents(spark, rows), split_paragraphs("text"), RANKS
    )
    assert collect_counts(counts_df) == sort_rows(brute_force_token_counts(rows))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_counts(queries.section_token_counts(spark, sample_dir)) == sort_rows(
        brute_force_token_counts(docs)
    )
