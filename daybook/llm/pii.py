"""PII detection with weak supervision, based on Ratner et al., "Data Programming" (2016).

Emails, IP addresses, card numbers and phone numbers in their base formats are always reported.
Looser patterns generate additional candidates, on which regex, gazetteer and context labelers vote.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus. The
resulting soft labels train a classifier that also uses shape and context features and makes the
final decision on each candidate. The texts are read once and are not shuffled.
"""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import sigmoid
from daybook.llm.frames import make_text_udf, text_or_empty
from daybook.llm.pii_labelers import LABELERS, Candidate, base_spans, candidates
from daybook.sources.scratch import materialize

# Prior probability that a candidate is PII.
_PRIOR = 0.25
_PRIOR_LOG_ODDS = math.log(_PRIOR / (1 - _PRIOR))
# Pseudo-counts for each labeler's reliability prior: total votes and correct votes.
_PRIOR_VOTES, _PRIOR_HITS = 20, 17
_EM_STEPS, _TRAINING_STEPS = 100, 150
_NUM_FEATURES = 4096
_VOTE_PENALTY, _FEATURE_PENALTY = 0.1, 3.0

_SPAN_FIELDS = "kind:string,start:bigint,end:bigint"
_FINDINGS_SCHEMA = (
    f"base array<struct<{_SPAN_FIELDS}>>, "
    f"candidates array<struct<{_SPAN_FIELDS},votes:array<tinyint>,features:array<int>>>"
)


def find_personal_data(
    docs: DataFrame, examples_per_pattern: int = 200, max_examples: int = 20_000
) -> DataFrame:
    """Detect PII and return ``doc_id``, ``base_spans`` and all ``spans`` for each row of ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by
    kind, base kinds first, and then by start. Spans added by the classifier never overlap another
    span. The classifier is trained on about ``examples_per_pattern`` distinct candidates per kind
    and vote pattern, capped at ``max_examples`` in total.

    Null and empty texts have no spans, and there is no limit on text length. Identical texts get
    identical spans, null or duplicate ids do not affect detection, and other columns are not read.
    """
    findings_col = make_text_udf(_scan_for_pii, _FINDINGS_SCHEMA)(
        F.make_valid_utf8(text_or_empty())
    )
    findings_df = materialize(docs.select("doc_id", findings_col.alias("found")))
    # Deduplicate so that a span repeated in the same context, as in copied documents, counts once.
    candidates_df = materialize(
        findings_df.select(F.inline("found.candidates")).drop("start", "end").distinct()
    )

    # Safe to collect: the number of kinds and vote patterns is bounded regardless of corpus size.
    pattern_counts = materialize(
        candidates_df.groupBy("kind", "votes").agg(F.count("*").alias("spans"))
    )
    patterns = sorted(pattern_counts.collect())
    reliabilities = estimate_reliabilities(
        _vote_matrix(patterns), np.array([p.spans for p in patterns])
    )
    is_sampled = F.pmod(F.xxhash64("features"), F.col("spans")) < examples_per_pattern
    sampled_df = candidates_df.join(
        F.broadcast(pattern_counts), ["kind", "votes"]
    ).filter(is_sampled)
    examples = sampled_df.orderBy(F.xxhash64("features"), "votes").take(max_examples)
    features = [row.features for row in examples]
    weights = train_span_classifier(_vote_matrix(examples), features, reliabilities)

    def classify_spans(findings: pa.Array) -> pa.Array:
        merged_spans = [
            _merge_accepted_spans(doc_findings, *weights)
            for doc_findings in findings.to_pylist()
        ]
        return pa.array(merged_spans, findings.type["base"].type)

    spans = F.arrow_udf(classify_spans, f"array<struct<{_SPAN_FIELDS}>>")("found")
    return findings_df.select(
        "doc_id", F.col("found.base").alias("base_spans"), spans.alias("spans")
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when not abstaining, from vote pattern (-1, 0, 1) counts."""
    reliabilities = np.full(votes.shape[1], _PRIOR_HITS / _PRIOR_VOTES)
    # Use only patterns with at least two votes, as a single vote would just reinforce the prior.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_EM_STEPS):
        posteriors = soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        reliabilities = (expected_correct + _PRIOR_HITS) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, assuming independent labeler errors."""
    return sigmoid(
        _PRIOR_LOG_ODDS + votes @ np.log(reliabilities / (1 - reliabilities))
    )


def train_span_classifier(
    votes: np.ndarray, features: list[list[int]], reliabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression to soft labels with AdaGrad; return vote and hashed feature weights."""
    targets = soft_labels(votes, reliabilities)
    rows = np.array(
        [row for row, row_features in enumerate(features) for _ in row_features], int
    )
    columns = np.array(
        [feature for row_features in features for feature in row_features], int
    )
    weights = np.zeros(votes.shape[1] + _NUM_FEATURES)
    squared_gradient_sum = 1e-6
    vote_weights, feature_weights = np.split(weights, [votes.shape[1]])
    for _ in range(_TRAINING_STEPS):
        feature_logits = np.bincount(rows, feature_weights[columns], len(features))
        errors = (
            sigmoid(_PRIOR_LOG_ODDS + votes @ vote_weights + feature_logits) - targets
        )
        vote_gradient = errors @ votes + _VOTE_PENALTY * vote_weights
        feature_gradient = (
            np.bincount(columns, errors[rows], _NUM_FEATURES)
            + _FEATURE_PENALTY * feature_weights
        )
        gradient = np.concatenate([vote_gradient, feature_gradient])
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return vote_weights, feature_weights


def _scan_for_pii(texts: pa.Array) -> pa.Array:
    span_fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    feature_fields = [
        ("votes", pa.list_(pa.int8())),
        ("features", pa.list_(pa.int32())),
    ]

    def extract_features(candidate: Candidate) -> tuple:
        votes = [labeler(candidate) for labeler in LABELERS]
        return (
            candidate.kind,
            candidate.start,
            candidate.end,
            votes,
            _hash_span_features(candidate),
        )

    texts = texts.to_pylist()
    base_array = pa.array(map(base_spans, texts), pa.list_(pa.struct(span_fields)))
    candidate_spans = [list(map(extract_features, candidates(text))) for text in texts]
    columns = [
        base_array,
        pa.array(candidate_spans, pa.list_(pa.struct(span_fields + feature_fields))),
    ]
    return pa.StructArray.from_arrays(columns, ["base", "candidates"])


def _hash_span_features(span: Candidate) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", span.text))
    features = [
        f"shape {shape}",
        f"length {len(span.text)}",
        *(f"word {word}" for word in span.words[:1] + span.words[-1:]),
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    ]
    return [
        zlib.crc32(f"{span.kind} {feature}".encode()) % _NUM_FEATURES
        for feature in features
    ]


def _vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], float).reshape(-1, len(LABELERS))


def _merge_accepted_spans(
    findings: dict, vote_weights: np.ndarray, feature_weights: np.ndarray
) -> list[dict]:
    """Return a text's base spans followed by its accepted candidates in order, skipping overlaps."""
    spans = findings["base"]
    candidate_spans = findings["candidates"]
    is_covered = np.zeros(
        max((span["end"] for span in spans + candidate_spans), default=0), bool
    )
    for span in spans:
        is_covered[span["start"] : span["end"]] = True
    for span in candidate_spans:
        score = (
            vote_weights @ span.pop("votes")
            + feature_weights[span.pop("features")].sum()
        )
        span_mask = is_covered[span["start"] : span["end"]]
        if _PRIOR_LOG_ODDS + score > 0 and not span_mask.any():
            span_mask[:] = True
            spans.append(span)
    return spans
