"""Tests for DartMinHash signatures and near-duplicate clustering."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import near_dedup
from daybook.llm.darts import dart_minhash_signatures, hash_shingle_cells
from daybook.llm.frames import BROADCAST_ROWS
from daybook.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from daybook.llm.queries import near_duplicates
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_classes(texts):
    """Compare all pairs of texts that share a shingle and merge the classes of near-duplicates."""
    multisets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    classes, postings = {}, defaultdict(list)
    for doc_id in sorted(multisets):
        candidates = {
            other_id for shingle in multisets[doc_id] for other_id in postings[shingle]
        }
        size_filtered = [
            c
            for c in candidates
            if 0.8 <= multisets[c].total() / multisets[doc_id].total() <= 1.25
        ]
        matched = {
            classes[c]
            for c in size_filtered
            if jaccard_similarity(multisets[doc_id], multisets[c]) >= 0.8
        }
        classes = {
            i: min(matched) if class_id in matched else class_id
            for i, class_id in classes.items()
        }
        classes[doc_id] = min(matched, default=doc_id)
        for shingle in multisets[doc_id]:
            postings[shingle].append(doc_id)
    return classes


def collect_class_ids(result):
    return {row.doc_id: row.class_id for row in result.collect()}


def signatures(texts, size, width=5):
    return dart_minhash_signatures(*hash_shingle_cells(pa.array(texts), width), size)


@pytest.mark.parametrize(
    "one, other",
    [
        ("a " * 9 + "b", "a " * 3 + "b b c"),
        (generate_text(1, 400), replace_random_words(generate_text(1, 400), 1, 60)),
        ("a", "b"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    first, second = signatures([one, other], 4000, width=1)
    expected = jaccard_similarity(shingles(one, 1), shingles(other, 1))
    assert (first == second).mean() == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 3000), "", generate_text(2, 7), "two words"]
    unbatched = np.vstack([signatures([text], 192) for text in texts])
    assert np.isfinite(unbatched).all() and (unbatched == signatures(texts, 192)).all()


def test_query_matches_brute_force(spark, medium):
    expected = brute_force_classes(
        {row["doc_id"]: row["text"] for row in read_parquet_rows(medium, "documents")}
    )
    assert collect_class_ids(near_duplicates(spark, medium)) == expected
    assert len(set(expected.values())) < 0.95 * len(expected)


def test_tiling_large_groups_preserves_connected_components(spark, set_conf):
    set_conf(BROADCAST_ROWS, "0")
    original = generate_text("group", 200)
    texts = [replace_random_words(original, seed, 1 + seed % 6) for seed in range(90)]
    chain = [generate_text("chain", 200)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 3))
    texts += (
        chain
        + [replace_random_words(text, 999, 1) for text in texts[4::6]]
        + [texts[0]] * 50
    )
    expected = brute_force_classes(dict(enumerate(texts)))
    result = near_duplicate_classes(
        documents(spark, texts), SimilaritySettings(tile_weight=8000)
    )
    assert collect_class_ids(result) == expected
    assert 5 < len(set(expected.values())) < 70


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    template = generate_text("template", 170)
    row_counts = []
    link_tiles = near_dedup._link_tiles
    texts = [f"{template} {generate_text(seed, 30)}" for seed in range(300)]
    texts += [replace_random_words(text, 1, 1) for text in texts[:3]]

    def link_tiles_spy(tiles, *args):
        row_counts.append(tiles.count())
        return link_tiles(tiles, *args)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    result = near_duplicate_classes(
        documents(spark, texts), SimilaritySettings(tile_weight=8000)
    )
    assert collect_class_ids(result) == {doc_id: doc_id % 300 for doc_id in range(303)}
    within_tile_rows, cross_tile_rows = row_counts
    assert cross_tile_rows < 4 * within_tile_rows


def test_edge_case_rows(spark):
    long = generate_text("long", 150_000)
    short = generate_text("short", 60)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two others"),
    ]
    rows += [
        (7, long),
        (8, replace_random_words(long, 1, 500)),
        (9, short),
        (9, short),
        (None, short),
    ]
    rows += [(9, generate_text("another", 60)), (None, generate_text("unnamed", 60))]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 1),
        (7, 7, 2),
    ]
    expected += [
        (8, 7, 2),
        (9, 9, 3),
        (9, 9, 3),
        (None, 9, 3),
        (9, 9, 1),
        (None, None, 1),
    ]
    assert Counter(map(tuple, near_duplicate_classes(docs).collect())) == Counter(
        expected
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_docs.collect()) == Counter(
        [1, 4, 6, 7, 9, 9, None]
    )


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
