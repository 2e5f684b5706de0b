"""Tests for the deleted-interpolation language model against pure Python n-gram counts."""

import math
import random
import zlib
from collections import Counter
from operator import mul

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from daybook.llm import language_model
from daybook.llm.language_model import fit_weights, fit_mixture_weights, score_texts
from daybook.llm.queries import language_model_scores
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def get_trigrams(text):
    padded = ["start", "start", *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def brute_force_scores(training_texts, texts, weights):
    trigrams = [ngram for text in training_texts for ngram in get_trigrams(text)]
    ngram_counts = Counter(ngram[skip:] for ngram in trigrams for skip in range(3))
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for text in texts:
        counts, score = [ngram_counts[token,] for token in tokenize(text)], 0
        for ngram in get_trigrams(text):
            suffixes = [
                ngram[skip:] for skip in (2, 1, 0) if context_counts[ngram[skip:-1]]
            ]
            bucket = (
                context_counts[suffixes[-1][:-1]].bit_length()
                if len(suffixes) > 1
                else 0
            )
            estimates = [
                1 / (vocab_size + 1),
                *(ngram_counts[s] / context_counts[s[:-1]] for s in suffixes),
            ]
            score += math.log10(
                sum(map(mul, weights[64 * len(suffixes) + bucket], estimates))
            )
        base_score = sum(
            math.log10((count + 1) / (n_tokens + vocab_size + 1)) for count in counts
        )
        yield len(counts), np.count_nonzero(counts), n_tokens, base_score, score


@pytest.fixture
def fitted(monkeypatch):
    """Capture the weights of each model fitted during the test."""
    captured_weights = []

    def fit_weights_spy(*args):
        captured_weights.append(fit_weights(*args))
        return captured_weights[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_weights_spy)
    return captured_weights


def test_query_matches_brute_force_and_beats_baseline(spark, small, fitted):
    rows = sorted(language_model_scores(spark, small).collect())
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(small, "documents")
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    assert [row[:2] for row in rows] == list(held_out.items())
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    expected = list(
        brute_force_scores(training_texts, texts.values(), fitted[0].tolist())
    )
    np.testing.assert_allclose([row[2:] for row in rows], expected, rtol=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    np.testing.assert_allclose(fitted[0].sum(axis=1), 1)


def test_edge_case_rows_across_blocks_and_shards(spark, fitted):
    rows = [(i, generate_text(i % 40, i)) for i in range(120)] + [
        (5, generate_text(5, 5)),
        (None, "BA de"),
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " \t"),
        (203, "ba " * 50_000),
        (205, "x" * 30_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = score_texts(docs, F.col("doc_id") % 3 > 0, block_bytes=8000).collect()
    training_texts = [text for doc_id, text in rows if doc_id and doc_id % 3]
    expected = brute_force_scores(
        training_texts, [text for _, text in rows], fitted[0].tolist()
    )
    expected = dict(zip([doc_id for doc_id, _ in rows], expected))
    assert len(result) == len(rows)
    np.testing.assert_allclose(
        [r[2:] for r in result], [expected[r.doc_id] for r in result], 1e-9
    )


def test_task_retries_do_not_change_scores(spark):
    @F.udf("boolean")
    def fail_on_first_attempt(doc_id):
        if doc_id % 25 == 24 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")
        return True

    docs = documents(spark, [generate_text(seed, 60) for seed in range(100)])
    retried_scores = score_texts(
        docs.filter(fail_on_first_attempt("doc_id")), F.lit(True), block_bytes=2000
    )
    assert sorted(retried_scores.collect()) == sorted(
        score_texts(docs, F.lit(True)).collect()
    )


def test_trigram_beats_bigram_on_second_order_sequences(spark):
    def generate_recurrence_text(seed):
        words = random.Random(seed).choices(range(11), k=2)
        while len(words) < 40:
            words.append((words[-1] + words[-2] + 1) % 11)
        return " ".join(map(str, words))

    docs = documents(spark, [generate_recurrence_text(seed) for seed in range(300)])
    bigram, trigram = (
        score_texts(docs, F.col("doc_id") >= 30, order)
        .filter("not is_training")
        .agg(F.sum("score"))
        for order in (2, 3)
    )
    assert trigram.first()[0] > bigram.first()[0] / 4


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.random.default_rng(0).dirichlet(np.full(50, 0.3), 3).T
    weights = np.array([0.1, 0.3, 0.6])
    estimated_weights = fit_mixture_weights(components, 1e6 * components @ weights)
    np.testing.assert_allclose(estimated_weights, weights, atol=1e-3)


def test_empty_table_and_empty_training_set(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    untrained = score_texts(documents(spark, ["a b"]), F.lit(False))
    assert untrained.collect() == [(0, False, 3, 0, 0, 0, 0)]
