"""Score texts with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

The probability of a token is a mixture of the uniform distribution and the maximum-likelihood
estimates of every order. Mixture weights are bucketed by the length of the longest context seen in
training and by its frequency on a log2 scale. One fold of the training texts is held out (deleted)
from the counts, and expectation-maximisation (EM) finds the weights that maximise its likelihood.
The final model combines those weights with the counts from all training texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import text_or_empty
from daybook.llm.ngram_counts import (
    DELETED,
    RETAINED,
    SCORED,
    CountedBlock,
    CountedCorpus,
)

MAX_ORDER = 5

_FREQUENCY_LEVELS = 64
# Held-out tokens are counted by the ratios of their estimates, each quantised to one byte on a log
# scale with this many steps per factor of two. The last step represents an estimate of zero.
_STEPS_PER_OCTAVE, _ZERO_STEP = 4, 255
_MAX_EM_STEPS, _EM_TOLERANCE = 200, 1e-6


@dataclass(frozen=True)
class _CorpusStats:
    texts: int
    tokens: int
    vocabulary: int


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    folds: int = 10,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows of ``docs`` where ``is_training`` is true, then score every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended. One
    of ``folds`` training folds is held out. ``block_bytes`` limits the data held by each task.

    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams) and ``score`` (under
    the model) for each row. Null text is treated as empty, and null ``is_training`` as false.
    Duplicate rows are counted separately, null ids are preserved, and other columns are not read.
    Every score is 0 if there are no training texts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    # Assign folds by text hash so duplicates cannot leak long n-grams into the held-out fold.
    is_held_out = F.pmod(F.xxhash64(text_or_empty()), F.lit(folds)) == 0
    role = F.when(
        is_training, F.when(is_held_out, DELETED).otherwise(RETAINED)
    ).otherwise(SCORED)
    texts = docs.select("doc_id", role.alias("role"), text_or_empty().alias("text"))
    corpus = CountedCorpus(texts, order, block_bytes)
    weights = fit_weights(corpus, order)
    stats = _CorpusStats(
        corpus.texts[RETAINED] + corpus.texts[DELETED],
        corpus.tokens[RETAINED] + corpus.tokens[DELETED],
        corpus.vocabulary,
    )

    def score_block(block: CountedBlock) -> pa.Table:
        buckets, estimates = _estimate_token_probabilities(block, stats)
        probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        add_one_probs = (block.counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
        starts = block.offsets[:-1]
        columns = {
            "doc_id": block.doc_ids,
            "is_training": np.full(len(starts), block.role != SCORED),
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(block.counts[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), stats.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }
        return pa.table(columns)

    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, is_training boolean, "
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
    return corpus.map_all(score_block, schema)


def fit_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit per-bucket interpolation weights for the uniform estimate and orders 1 to ``order``.

    All held-out tokens are binned on a fixed grid, and one task fits each bucket's histogram. A
    bucket with no held-out tokens falls back to the next lower frequency level, or to equal weights
    if there is none.
    """
    stats = _CorpusStats(
        corpus.texts[RETAINED], corpus.tokens[RETAINED], corpus.vocabulary
    )
    cell_bits = 8 * (order + 1)

    def build_histogram(block: CountedBlock) -> pa.Table:
        cells, estimates = _estimate_token_probabilities(block, stats)
        max_estimate = np.maximum.reduce(estimates)
        for estimate in reversed(estimates):
            with np.errstate(divide="ignore"):
                steps = np.round(_STEPS_PER_OCTAVE * np.log2(max_estimate / estimate))
            cells = cells << 8 | np.minimum(steps, _ZERO_STEP).astype(np.int64)
        cells, token_counts = np.unique(cells, return_counts=True)
        return pa.table(
            {"bucket": cells >> cell_bits, "cell": cells, "tokens": token_counts}
        )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cell")
        bucket = histogram["bucket"][0].as_py()
        num_components = bucket // _FREQUENCY_LEVELS + 1
        steps = (
            histogram["cell"].to_numpy()[:, None] >> 8 * np.arange(num_components)
            & 0xFF
        )
        ratios = np.where(steps == _ZERO_STEP, 0, 0.5 ** (steps / _STEPS_PER_OCTAVE))
        weights = fit_mixture_weights(ratios, histogram["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights]})

    histograms = corpus.map_deleted(
        build_histogram, "bucket bigint, cell bigint, tokens bigint"
    )
    histograms = histograms.groupBy("bucket", "cell").agg(
        F.sum("tokens").alias("tokens")
    )
    schema = "bucket bigint, weights array<double>"
    fitted_weights = dict(
        histograms.groupBy("bucket").applyInArrow(fit_bucket, schema).collect()
    )

    weights = np.zeros(((order + 1) * _FREQUENCY_LEVELS, order + 1))
    for bucket in range(len(weights)):
        bucket_order, level = divmod(bucket, _FREQUENCY_LEVELS)
        fallback = (
            weights[bucket - 1, : bucket_order + 1] if level else 1 / (bucket_order + 1)
        )
        weights[bucket, : bucket_order + 1] = fitted_weights.get(bucket, fallback)
    return weights


def fit_mixture_weights(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column of ``likelihoods`` with EM, weighting rows by ``counts``.

    Each component gets a pseudocount of one so that no weight becomes zero.
    """
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_EM_STEPS):
        expected_counts = (
            weights * ((counts / (likelihoods @ weights)) @ likelihoods) + 1
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _estimate_token_probabilities(
    block: CountedBlock, stats: _CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its uniform and per-order probability estimates."""
    num_tokens = block.offsets[-1]
    estimates = [np.broadcast_to(1 / (stats.vocabulary + 1), num_tokens)]
    buckets = np.zeros(num_tokens, np.int64)
    context_counts = np.full(num_tokens, stats.tokens)
    for n, counts in enumerate(block.counts, start=1):
        estimates.append(
            np.minimum(counts, context_counts) / np.maximum(context_counts, 1)
        )
        levels = np.frexp(context_counts)[1] if n > 1 else 0
        buckets = np.where(context_counts > 0, n * _FREQUENCY_LEVELS + levels, buckets)
        # The context of the next order is the n-gram that ends one token earlier.
        context_counts = np.roll(counts, 1)
        context_counts[block.offsets[:-1]] = stats.texts
    return buckets, estimates
