"""Tests for the Bradley-Terry quality classifier."""

import zlib

import pytest

from daybook.llm.quality import (
    PASS_THRESHOLD,
    calibrate_threshold,
    fit_ranker,
    train_classifier,
)
from daybook.llm.queries import quality_scores
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(text, interval):
    """Simulate low-quality text by appending symbols to one in every `interval` words."""
    return " ".join(w + "$$$" * (i % interval == 0) for i, w in enumerate(text.split()))


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    scores = {row.doc_id: row for row in quality_scores(spark, medium).collect()}
    assert len(scores) == len(read_parquet_rows(medium, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(medium, "labels")
    }
    is_correct = [
        scores[i].predicted == quality
        for i, quality in labels.items()
        if scores[i].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97

    flipped_labels = [
        (i, 1 - quality if scores[i].held_out else quality)
        for i, quality in labels.items()
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = {
        row.doc_id: row.score for row in quality_scores(spark, str(tmp_path)).collect()
    }
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}
    )


def test_pairwise_ranker_orders_by_quality_and_thresholds_at_quantile(spark):
    noise_intervals = [1, 3, 10, 1000]
    docs = documents(
        spark,
        [
            corrupt_text(generate_text(i, 200), noise_intervals[i % 4])
            for i in range(200)
        ],
    )
    pairs = [(i + 1, i) for i in range(100) if i % 4 < 3] + [(None, 1), (777, 2)]
    ranker = fit_ranker(docs, table(spark, pairs, "winner bigint, loser bigint"))
    ranked = docs.select("doc_id", ranker.strength().alias("strength")).orderBy(
        "strength"
    )
    assert [row.doc_id % 4 for row in ranked.collect()] == sorted(
        i % 4 for i in range(200)
    )
    passing_docs = calibrate_threshold(ranker, docs, reject_share=0.25).keep_passing(
        docs
    )
    assert {row.doc_id for row in passing_docs.collect()} == {
        i for i in range(200) if i % 4
    }


def test_edge_case_rows(spark):
    rows = [
        (i, corrupt_text(generate_text(i, 80), 1) if i % 2 else generate_text(i, 80))
        for i in range(20)
    ]
    clean_rows = [
        (None, generate_text("a", 50)),
        (30, generate_text("b", 200_000)),
        rows[0],
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, *clean_rows, (31, None), (32, "")])
    )
    labels = [(i, 1 - i % 2) for i in range(20)] + [
        (0, 1),
        (None, 0),
        (30, None),
        (99, 0),
        (31, 7),
    ]
    model = train_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert scores[31] == scores[32] and 0 <= scores[31] <= 1
    passing_docs = model.keep_passing(docs).filter("text != ''")
    assert passing_docs.columns == docs.columns
    assert [(row.doc_id, row.text) for row in passing_docs.collect()] == rows[
        ::2
    ] + clean_rows


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 1)]])
def test_all_documents_pass_without_training_pairs(spark, labels):
    docs = documents(spark, ["one", "two"])
    model = train_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    (score,) = {score for (score,) in docs.select(model.score()).collect()}
    assert score >= PASS_THRESHOLD


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        train_classifier(docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        .keep_passing(docs)
        .count()
        == 0
    )
