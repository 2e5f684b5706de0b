"""Tests for benchmark contamination detection and removal."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from daybook.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from daybook.llm.queries import benchmark_contamination
from daybook.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

ITEMS = "item_id bigint, text string"


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts, items):
    """Yield the word count, contaminated word positions and matching item IDs for each text."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            windows[words[start : start + 10]].add(item_id)
    lengths = set(map(len, windows))
    for words in map(words_of, texts):
        positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := windows.get(words[start : start + length]):
                    positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), sorted(positions), sorted(item_ids - {None})


def collect_contamination(result):
    return [
        (
            row.n_words,
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in sorted(result.collect())
    ]


def test_query_matches_brute_force(spark, medium):
    docs = read_parquet_rows(medium, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(medium, "benchmark")
    ]
    expected = []
    for doc, (n_words, positions, ids) in zip(
        docs, brute_force_contamination([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (doc["doc_id"], n_words, len(positions), len(ids), digest, bool(positions))
        )
    assert sorted(
        map(tuple, benchmark_contamination(spark, medium).collect())
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_query_matches_sql(spark, small):
    assert_matches_sql(
        benchmark_contamination(spark, small), small, BENCHMARK_CONTAMINATION
    )


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(block_bytes=3000, shingle_words=1)]
)
def test_small_vocabulary_with_short_and_overlapping_items(spark, matching):
    rng = random.Random(3)

    def generate_random_text(count):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" ,_\n") for _ in range(count)
        )

    items = list(enumerate(generate_random_text(count) for count in [*range(6, 24), 0]))
    items += [(30, "rare"), (31, "Two words"), (32, items[8][1]), items[9]]
    items += [(None, "x y z"), (33, None)]
    texts = [generate_random_text(count) for count in range(60)] + [
        "so RARE!",
        "two",
        "words two words",
        "x-y-z",
    ]
    texts += [None, "", generate_random_text(100_000)]
    benchmark = with_clashing_columns(table(spark, items, ITEMS))
    result = find_contamination(
        with_clashing_columns(documents(spark, texts)), benchmark, matching
    )
    assert collect_contamination(result) == list(
        brute_force_contamination(texts, items)
    )


def test_partial_containment_matches_edited_window(spark):
    item = generate_text("item", 10)
    edited_texts = [
        f"start {replace_random_words(item, seed, 1)} end" for seed in range(20)
    ]
    docs = documents(spark, [*edited_texts, "start"])
    benchmark = table(spark, [(7, item)], ITEMS)
    assert drop_contaminated(docs, benchmark).count() == 21
    partial_matches = collect_contamination(
        find_contamination(docs, benchmark, MatchSettings(containment=0.6))
    )
    assert partial_matches == [(12, list(range(1, 11)), [7])] * 20 + [(1, [], [])]


@pytest.mark.parametrize("matching", [MatchSettings(), MatchSettings(block_bytes=200)])
def test_drop_contaminated_preserves_clean_rows(spark, matching):
    item = generate_text("item", 30)
    rows = [
        (None, item),
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
        (1, f"x {item}"),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, table(spark, [(1, item), (2, "other")], ITEMS), matching
    )
    assert clean_docs.collect() == [
        row for row in docs.collect() if item not in (row.text or "")
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], ITEMS)
        ).count()
        == 0
    )
    result = find_contamination(documents(spark, ["a b"]), table(spark, [], ITEMS))
    assert collect_contamination(result) == [(2, [], [])]
