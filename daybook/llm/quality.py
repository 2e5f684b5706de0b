"""Text quality classifier based on Bradley-Terry ranking.

A text's strength is a linear function of its features, and it is preferred to another text with
probability ``sigmoid(strength - other_strength)``. The weights are fitted on a bounded sample of
preference pairs. Pairs only define a relative ranking, so the decision threshold is set to a
quantile of the strengths across the whole corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName
from daybook.llm.arrays import (
    list_array_to_matrix,
    flatten_bytes,
    matrix_to_list_array,
    lengths_to_row_indices,
    runs,
    normalized_histograms,
    sigmoid,
)
from daybook.llm.frames import bounded_sample, make_text_udf, text_or_empty
from daybook.llm.words import WordBatch, ngram_hashes
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

PASS_THRESHOLD = 0.7
MAX_PAIRS = 20_000

# The relative frequency of each byte group is a feature. All remaining bytes form one more group.
_BYTE_GROUPS = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    *(char.encode() for char in string.punctuation),
]
_WORD_BUCKETS = 128
# Scale down the numerous word features so they only dominate when many pairs support them.
_WORD_SCALE = 0.1
_REPEAT_WIDTHS = 3
_NUM_FEATURES = len(_BYTE_GROUPS) + 1 + _REPEAT_WIDTHS + 2 + _WORD_BUCKETS

_PAIRS_PER_LABEL = 4
_NEWTON_STEPS = 12
# Strengths are counted in fixed-width bins so corpus quantiles can be computed in bounded memory.
_STEPS_PER_UNIT, _MAX_STRENGTH = 256, 32


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the minimum strength (``cut``) a text needs to pass."""

    weights: np.ndarray
    cut: float = 0.0

    def strength(self, text: ColumnOrName = "text") -> Column:
        """Return the Bradley-Terry strength of a text, without truncating it.

        Null, empty and blank texts get the minimum strength and never pass.
        """
        weights = self.weights

        def compute_strengths(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            has_words = features[:, -_WORD_BUCKETS:].any(axis=1)
            strengths = np.where(has_words, (features * weights).sum(axis=1), -np.inf)
            return pa.array(np.clip(strengths, -_MAX_STRENGTH, _MAX_STRENGTH))

        return make_text_udf(compute_strengths, "double")(text_or_empty(text))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Convert the strength to a score from 0 to 1, with ``cut`` at ``PASS_THRESHOLD``."""
        log_odds = (
            self.strength(text)
            - self.cut
            + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
        )
        return 1 / (1 + F.exp(-log_odds))

    def keep_passing(self, docs: DataFrame) -> DataFrame:
        """Keep rows whose ``text`` passes, with all columns. Identical texts score the same."""
        return docs.filter(self.score() >= PASS_THRESHOLD)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit a ranker and calibrate its threshold on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels are deduplicated, and those with a null, an unknown id or an invalid value are ignored.
    If either class is missing, all texts that contain words get the same score and pass.
    """
    labels_df = labels.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "quality"
    )
    labels_df = labels_df.filter(F.col("quality").isin(0, 1)).distinct()
    labels_df = materialize(
        labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    ranker = fit_ranker(docs, build_preference_pairs(labels_df, max_pairs), max_pairs)
    return calibrate_threshold(ranker, docs, labels=labels_df)


def build_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` pairs of a positive ``winner`` and a negative ``loser``.

    Each sampled document appears in several pairs.
    """

    def sample_doc_ids(quality: int) -> pa.ChunkedArray:
        ids = labels.filter(F.col("quality") == quality).select("doc_id")
        return bounded_sample(ids, max_pairs // _PAIRS_PER_LABEL, "doc_id")["doc_id"]

    pos, neg = sample_doc_ids(1), sample_doc_ids(0)
    indices = np.arange(
        _PAIRS_PER_LABEL * max(len(pos), len(neg)) if len(pos) and len(neg) else 0
    )
    winners = pos.take(indices % max(len(pos), 1))
    losers = neg.take(np.random.default_rng(0).permutation(indices) % max(len(neg), 1))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 0.3,
) -> QualityModel:
    """Fit weights by minimising the logistic loss on ``winner`` - ``loser`` feature differences.

    Samples at most ``max_pairs`` distinct pairs and ignores those with a null or unknown id. If an
    id has several texts, the lexicographically smallest feature vector is used. ``l2_penalty`` is
    the ridge regularisation strength.
    """
    pairs = bounded_sample(
        preferences.select("winner", "loser"), max_pairs, "winner", "loser"
    )
    ids = pa.chunked_array(
        pairs["winner"].chunks + pairs["loser"].chunks, pairs["winner"].type
    )
    sampled_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": ids.unique()})
    )
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(text_features(texts)), "array<double>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")
        .select("doc_id", features_udf(text_or_empty()).alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    id_to_row = {
        doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())
    }
    rows = np.array(
        [id_to_row.get(doc_id, -1) for doc_id in ids.to_pylist()], int
    ).reshape(2, -1)
    winners, losers = rows[:, (rows >= 0).all(axis=0)]
    features = list_array_to_matrix(examples["features"], _NUM_FEATURES)
    return QualityModel(
        _fit_bradley_terry(features[winners] - features[losers], l2_penalty)
    )


def calibrate_threshold(
    model: QualityModel,
    docs: DataFrame,
    reject_share: float | None = None,
    labels: DataFrame | None = None,
) -> QualityModel:
    """Return a model whose threshold is a quantile of the strengths of all ``docs``.

    Pass either ``reject_share``, or ``labels`` to select the quantile with the fewest
    misclassifications. Ties are never split: if the quantile falls within a tie, those texts pass.
    """
    if (reject_share is None) == (labels is None):
        raise ValueError("give either reject_share or labels")
    binned_df = docs.select(
        "doc_id", F.round(model.strength() * _STEPS_PER_UNIT).alias("step")
    )
    if labels is None:
        binned_df = binned_df.withColumn("quality", F.lit(None).cast("int"))
    else:
        binned_df = lookup_join(
            binned_df, labels.select("doc_id", "quality"), "doc_id", "left"
        )
    gain = F.count_if(F.col("quality") == 0) - F.count_if(F.col("quality") == 1)
    histogram = sorted(binned_df.groupBy("step").agg(F.count("*"), gain).collect())
    if not histogram or not model.weights.any():
        return QualityModel(model.weights, -1.0)

    bins, counts, gains = np.array(histogram, float).T
    # Threshold i rejects the first i bins and lies halfway between the adjacent bins.
    thresholds = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + bins[1:]) // 2 + 0.5, [bins[-1] + 1]]
    )
    reject_shares = np.append(0, np.cumsum(counts)) / counts.sum()
    if labels is not None:
        agreement = np.append(0, np.cumsum(gains))
        best_indices = np.flatnonzero(agreement == agreement.max())
        margins = np.diff(bins, prepend=bins[0], append=bins[-1])
        reject_share = reject_shares[best_indices[np.argmax(margins[best_indices])]]
    threshold = thresholds[np.searchsorted(reject_shares, reject_share, "right") - 1]
    return QualityModel(
        model.weights, max(float(threshold) / _STEPS_PER_UNIT, 1 - _MAX_STRENGTH)
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte frequencies, repetition, length and hashed words."""
    data, offsets = flatten_bytes(texts)
    byte_to_group = np.full(256, len(_BYTE_GROUPS), np.uint8)
    for group, members in enumerate(_BYTE_GROUPS):
        byte_to_group[list(members)] = group
    byte_freqs = normalized_histograms(
        byte_to_group[data], np.diff(offsets), len(_BYTE_GROUPS) + 1
    )

    words = WordBatch(texts)
    row_ids = lengths_to_row_indices(words.counts)
    lengths = np.maximum(words.counts, 1)
    repeats = []
    for ngrams in ngram_hashes(words.hashes, words.offsets, _REPEAT_WIDTHS):
        sorted_keys = np.sort((row_ids << 40) | (ngrams >> 24).view(np.int64))
        repeats.append(
            words.counts
            - np.bincount(row_ids[runs(sorted_keys)[0]], minlength=len(texts))
        )
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    repeats.append(np.bincount(row_ids[1:][is_adjacent_repeat], minlength=len(texts)))
    word_freqs = normalized_histograms(
        (words.hashes % _WORD_BUCKETS).view(np.int64), words.counts, _WORD_BUCKETS
    )
    return np.column_stack(
        [
            np.sqrt(byte_freqs),
            *(count / lengths for count in repeats),
            np.log(lengths) / 10,
            _WORD_SCALE * np.sqrt(word_freqs),
        ]
    )


def _fit_bradley_terry(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the L2-penalised ``-log sigmoid(feature_diffs @ weights)`` with Newton's method."""
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = sigmoid(-feature_diffs @ weights)
        gradient = l2_penalty * weights - feature_diffs.T @ error_probs
        hessian = (feature_diffs.T * (error_probs * (1 - error_probs))) @ feature_diffs
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights
