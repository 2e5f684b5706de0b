"""Tests for deduplication of multi-line passages."""

import random
import re

import pytest
from pyspark.sql import functions as F

from daybook.llm import line_dedup
from daybook.llm.frames import BROADCAST_ROWS
from daybook.llm.line_dedup import line_chunks, remove_repeated_chunks
from daybook.llm.queries import deduplicated_lines
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)


def lines(seed, count):
    return [generate_text(f"{seed}/{line_no}", 8) for line_no in range(count)]


def collect_chunks(docs):
    chunks = line_chunks(
        docs.withColumnRenamed("doc_id", "document"), window=2, min_lines=2
    )
    return sorted(chunks.select("document", "start", "length").collect())


def find_duplicate_passage_lines(lines_by_doc):
    """Yield (doc_id, line_no) for passages over 50 words whose line pairs (or only line) occurred earlier."""
    seen = set()
    for doc_id, doc_lines in sorted(lines_by_doc.items()):
        runs = []
        for line_no, line in enumerate(doc_lines):
            pair = tuple(doc_lines[max(line_no - 1, 0) : line_no + 1])
            if line_no and pair in seen:
                runs[-1].append(line_no)
            else:
                runs.append([line_no])
            if line in seen and len(line.encode().split()) > 50:
                yield doc_id, line_no
            seen |= {pair, line}
        for run in runs:
            if (
                len(run) > 1
                and sum(len(doc_lines[line_no].encode().split()) for line_no in run)
                > 50
            ):
                yield from ((doc_id, line_no) for line_no in run)


def brute_force_dedup(docs, with_passages=True):
    """Return texts by document ID, removing later copies of chunks and, optionally, passages."""
    lines_by_doc = {row.doc_id: row.text.split("\n") for row in docs.collect()}
    seen, removed = set(), set(
        find_duplicate_passage_lines(lines_by_doc) if with_passages else ()
    )
    for doc_id, start, length in collect_chunks(docs):
        chunk = tuple(lines_by_doc[doc_id][start : start + length])
        if chunk in seen:
            removed |= {(doc_id, line_no) for line_no in range(start, start + length)}
        seen.add(chunk)
    return {
        doc_id: "\n".join(
            line for n, line in enumerate(doc_lines) if (doc_id, n) not in removed
        )
        for doc_id, doc_lines in lines_by_doc.items()
    }


def collect_texts(result):
    return {row.doc_id: row.text for row in result.collect()}


def test_query_matches_brute_force_without_python_udfs(spark, medium):
    result = deduplicated_lines(spark, medium)
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert collect_texts(result) == brute_force_dedup(
        spark.read.parquet(f"{medium}/documents.parquet")
    )
    assert collect_texts(result) != {
        row["doc_id"]: row["text"] for row in read_parquet_rows(medium, "documents")
    }


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_removes_duplicate_passage_at_any_offset(spark, set_conf, broadcast_rows):
    set_conf(BROADCAST_ROWS, broadcast_rows)
    passage = lines("passage", 30)
    unique_lines = [
        (lines(f"before {n}", n), lines(f"after {n}", 7 - n)) for n in range(8)
    ]
    docs = documents(
        spark, ["\n".join(before + passage + after) for before, after in unique_lines]
    )
    result = collect_texts(remove_repeated_chunks(docs))
    assert result[0].split("\n") == passage + unique_lines[0][1]
    for doc_id, (before, after) in list(enumerate(unique_lines))[1:]:
        assert result[doc_id].split("\n") == before + after


def test_removes_entire_long_passage_regardless_of_line_count(spark):
    texts, expected = [], []
    for word_counts in ([51], [26, 25], [1, 49, 1], [200, 3], [17, 17, 17], [3] * 17):
        passage = [
            generate_text(f"{word_counts}/{line_no}", n_words)
            for line_no, n_words in enumerate(word_counts)
        ]
        for copy in range(6):
            before = lines(f"{word_counts}<{copy}", copy)
            after = lines(f"{word_counts}>{copy}", 5 - copy)
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if copy else texts[-1])
    assert collect_texts(remove_repeated_chunks(documents(spark, texts))) == dict(
        enumerate(expected)
    )


def test_keeps_repeated_lines_that_do_not_form_a_passage(spark):
    shared_lines = lines("common", 12)
    fifty_words = generate_text("fifty", 50)
    texts = [
        "\n".join(shared_lines),
        "\n".join(reversed(shared_lines)),
        f"a\n{fifty_words}",
        f"{fifty_words}\nb",
    ]
    assert collect_texts(remove_repeated_chunks(documents(spark, texts))) == dict(
        enumerate(texts)
    )


def test_passage_dedup_can_be_disabled(spark):
    passage = lines("passage", 30)
    docs = documents(
        spark, ["\n".join(lines(n, n) + passage + [str(n)]) for n in range(6)]
    )
    result = collect_texts(remove_repeated_chunks(docs, passage_words=None))
    assert (
        result
        == brute_force_dedup(docs, with_passages=False)
        != brute_force_dedup(docs)
    )


def test_chunks_cover_each_line_once_and_respect_min_lines(spark):
    sizes = range(2, 40)
    chunks = collect_chunks(
        documents(spark, [(n, "\n".join(lines(n, n))) for n in sizes])
    )
    assert min(chunk.length for chunk in chunks) == 2
    covered = [
        (doc_id, line_no)
        for doc_id, start, n in chunks
        for line_no in range(start, start + n)
    ]
    assert covered == [(n, line_no) for n in sizes for line_no in range(n)]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def make_colliding_chunks(*args):
        return line_chunks(*args).withColumn("chunk_hash", F.lit(0))

    rng = random.Random(1)
    docs = documents(spark, ["\n".join(rng.choices("abc", k=12)) for _ in range(40)])
    monkeypatch.setattr(line_dedup, "line_chunks", make_colliding_chunks)
    assert collect_texts(remove_repeated_chunks(docs)) == brute_force_dedup(docs)


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {line_no}" for line_no in range(60_000))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 0, 0),
        (3, "\n \n\n", "\n \n\n", 4, 0),
        (4, "\n \n\n", "\n \n\n", 4, 0),
        (5, "one line", "one line", 1, 0),
        (6, "one line", "one line", 1, 0),
        (7, "a\nb", "a\nb", 2, 0),
        (7, "a\nb", "a\nb", 2, 0),
        (7, "c\nd", "", 2, 2),
        (None, "c\nd", "c\nd", 2, 0),
        (8, long_text, long_text, 60_000, 0),
        (9, long_text, "", 60_000, 60_000),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    result = remove_repeated_chunks(docs)
    assert result.columns == [*docs.columns, "n_lines", "removed_lines"]
    rows = result.select(
        "doc_id", "text", "n_lines", "removed_lines", "lines"
    ).collect()
    expected = [(case[0], *case[2:], "lines") for case in cases]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
