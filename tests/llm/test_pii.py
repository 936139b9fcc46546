"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, create_df, sort_rows, edge_case_documents
from tillhouse.llm import queries
from tillhouse.llm.pii.boosting import BoostedTrees
from tillhouse.llm.pii.detector import Detector, default_detector
from tillhouse.llm.pii.examples import generate_synthetic_examples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_base_spans(actual, rows):
    expected = []
    for doc_id, text in rows:
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in BASE_RULES.items()
        ]
        serialized = ",".join(span for spans in spans_by_kind for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        row[:6] for row in expected
    )
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert set(expected_row[6].split(",")) - {""} <= set(row[6].split(","))


def redacted(spark, texts):
    redacted_col = default_detector(spark).redacted(F.col("text"))
    rows = documents(spark, enumerate(texts)).select("doc_id", redacted_col).collect()
    return [text for _, text in sorted(rows)]


def test_boosted_trees_learn_xor_and_spark_margins_match_numpy(spark):
    x = np.random.default_rng(0).integers(0, 6, (400, 4))
    labels = (x[:, 0] > 1) ^ (x[:, 2] > 3)
    model = BoostedTrees.fit(x, labels, trees=10, depth=3)
    assert ((model.margins(x) > 0) == labels).all()
    features_df = create_df(
        spark, enumerate(x.tolist()), number=pa.int64(), x=pa.list_(pa.int32())
    )
    margins = [
        m
        for _, m in sorted(
            features_df.select("number", model.margin(F.col("x"))).collect()
        )
    ]
    assert margins == pytest.approx(model.margins(x).tolist())


def test_precision_recall_and_calibration_on_held_out_examples(spark):
    spans_col = default_detector(spark).spans(F.col("text")).alias("found")
    rows = (
        generate_synthetic_examples(spark, 500, seed=99)
        .select("spans", spans_col)
        .collect()
    )
    predictions = [
        (s, (s.kind, s.start, s.end) in row.spans) for row in rows for s in row.found
    ]
    true_positives = sum(is_correct for _, is_correct in predictions)
    assert true_positives > 0.97 * len(predictions) and true_positives > 0.95 * sum(
        len(row.spans) for row in rows
    )
    probs, labels = zip(
        *(
            (span.chance, is_correct)
            for span, is_correct in predictions
            if not span.base
        )
    )
    assert len(probs) > 300 and np.mean(probs) == pytest.approx(
        np.mean(labels), abs=0.03
    )


def test_redaction_depends_on_format_and_context(spark):
    redactions = {
        "Call me on 2025550147 today": "Call me on [PHONE] today",
        "🙂 jo.doe [at] example [dot] org, é@example.org": "🙂 [EMAIL], [EMAIL]",
        "from 2001:db8::7 and 192.0.2.1.": "from [IP] and [IP].",
        "+1 (202) 555-0147 4111111111111111": "[PHONE] [CARD]",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "root@192.0.2.1\n(202) 555-0147": "[EMAIL]\n[PHONE]",
    }
    non_pii = [
        "Order 2025550147 has shipped",
        "on 2024-03-15 at 12:30:45, or 15.03.2024",
        "it cost 12 345 678 901 € or 1999.99",
        "Version 2.0 of std::vector, pages 120-134",
        "card 4111 1111 1111 1112 has a wrong check digit",
    ]
    assert redacted(spark, [*redactions, *non_pii]) == [*redactions.values(), *non_pii]


def test_redaction_handles_null_empty_and_large_texts(spark):
    long_runs = ["a" * 300_000 + "@", "1" * 300_000, "+1" + " " * 300_000]
    texts = [None, "", "é a@example.org " * 20_000, "a@b" + ".c" * 100_000, *long_runs]
    assert redacted(spark, texts) == [
        None,
        "",
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
        *long_runs,
    ]


@pytest.mark.parametrize("count", [1500, 0], ids=["odd", "empty"])
def test_base_spans_match_reference_regexes(spark, tmp_path, count):
    rng = random.Random(1)
    fragments = [
        *"a.@+- ()1🙂é\n",
        "b@c.d",
        "1.2.",
        "255",
        "256",
        "00000000000007",
        "4111111111111111",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=30))) for i in range(count)
    ] + edge_case_documents()[:count]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_base_spans(queries.personal_data_spans(spark, str(tmp_path)).collect(), rows)


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        Detector.fit(generate_synthetic_examples(spark, 0))


def test_query_finds_base_spans_without_python_udfs_or_shuffle(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert_base_spans(result_df.collect(), docs)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
