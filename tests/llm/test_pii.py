"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.pii import estimate_reliabilities, find_personal_data
from daybook.llm.pii_labelers import base_spans
from daybook.llm.queries import personal_data
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    checksum = sum(
        sum(extract_digits(str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [*"aé_@.-+( \n1٣", "a@b.c", "1.2.3", "256", "007"]
FRAGMENTS += ["4111 1111 1111 1111", "+49 30 1234"]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert base_spans(text) == brute_force_pii_spans(text)


def test_query_matches_brute_force_and_does_not_flag_clean_documents(spark, medium):
    rows = {row.doc_id: row for row in personal_data(spark, medium).collect()}
    for doc in read_parquet_rows(medium, "documents"):
        row, spans = rows.pop(doc["doc_id"]), brute_force_pii_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_FORMATS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)
        if not re.search(r"@|\d\S*\d\S*\d|AKIA", doc["text"]):
            assert row.spans == ""
    assert not rows


def test_classifier_detects_pii_missed_by_base_patterns(spark):
    pii_cases = [
        ("write to {} soon", "contact", "ann [at] example [dot] org"),
        ("the server {} failed", "network", "2001:db8:0:1::7"),
        ("pay to {} today", "account", "GB82 WEST 1234 5698 7654 32"),
        ("with amex {}", "account", "3782 822463 10005"),
        ("ssn {}", "identity", "078-05-1120"),
        ("please call {}", "telephone", "(202) 555-0143"),
        ('token = "{}"', "secret", "0f1e2d3c4b5a69788796a5b4c3d2e1f0"),
        ("lives at {}.", "address", "12 Maple Street"),
        ("Dear {}, hello", "name", "Jane Doe"),
        ("ask Dr. {} about it", "name", "Zora Quill"),
        ("\U0001f600 {}", "email", "ann@example.org"),
    ]
    non_pii_texts = [
        "on 2024-01-15 it cost 1234567.89",
        "version 300.1.2.3",
        "order 1234567890123456",
    ]
    non_pii_texts += ["commit 0f1e2d3c4b5a69788796a5b4c3d2e1f0"]
    non_pii_texts += ["The General Public License", "Ba Ba Ba"]
    texts = [
        f"{generate_text(n, 9)} {template.format(value)}"
        for n, (template, _, value) in enumerate(pii_cases)
    ]
    texts += [f"{generate_text(n, 9)} {text}" for n, text in enumerate(non_pii_texts)]
    rows = sorted(find_personal_data(documents(spark, texts)).collect())
    detected = [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for row, text in zip(rows, texts)
    ]
    assert detected == [[case[1:]] for case in pii_cases] + [[]] * len(non_pii_texts)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = np.where(rng.random((40_000, 1)) < 0.25, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    estimate = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimate, true_reliabilities, atol=0.02)


def test_edge_case_rows(spark):
    repetitive_lines = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 20_000,
        "a." * 100_000,
        "+1" + " " * 100_000,
    ]
    long_text = "\n".join([*repetitive_lines, "0" * 5000 + ".1.2.3 x@y.z"])
    rows = [
        (1, None),
        (2, ""),
        (None, "x@y.z"),
        (3, "x@y.z"),
        (3, "x@y.z"),
        (4, long_text),
    ]
    result = find_personal_data(with_clashing_columns(documents(spark, rows))).collect()
    email_spans = [("email", 0, 5)]
    end = len(long_text)
    expected = {1: [], 2: [], None: email_spans, 3: email_spans}
    expected[4] = [("email", end - 5, end), ("ip", end - 5012, end - 6)]
    assert len(result) == len(rows)
    assert all(row.spans == row.base_spans == expected[row.doc_id] for row in result)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
