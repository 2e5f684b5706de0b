"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from daybook.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 25)


def clean(seed):
    return "\n".join(generate_text(f"{seed}/{line_no}", 20) for line_no in range(5))


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    return clean(seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = table(
        spark, [(i, int(i < 10)) for i in range(20)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    labelled_docs = documents(
        spark, [clean(i) if i < 10 else junk(i) for i in range(20)]
    )
    labelled_docs.write.parquet(f"{path}/documents.parquet")
    benchmark = table(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    passage = "\n".join(clean(f"passage {n}") for n in range(4))
    one_line = generate_text("one line", 200)
    texts = {i: clean(i) if i < 10 else junk(i) for i in range(21)}
    texts |= {
        30: clean(0),
        31: f"{clean(31)}\n{passage}",
        32: f"{passage}\n{clean(32)}",
    }
    texts |= {
        40: one_line,
        41: replace_random_words(one_line, 1, 2),
        42: one_line,
        50: f"{clean(50)} {BENCHMARK_ITEM}",
    }
    texts |= {43: generate_text("short line", 50), 44: generate_text("short line", 50)}
    texts |= {None: clean("unnamed"), 60: generate_text("long", 50_000)}
    rows = [(i, text, None, None, len(text)) for i, text in texts.items()]
    docs, removed_by_stage = table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA), []
    for _, apply in STAGES[:-1]:
        input_ids = [row.doc_id for row in docs.collect()]
        docs = materialize(apply(spark, with_clashing_columns(docs), folder))
        assert docs.columns == DOCUMENT_COLUMNS
        output_ids = [row.doc_id for row in docs.collect()]
        removed_by_stage.append(
            {i for i in input_ids if output_ids.count(i) < input_ids.count(i)}
        )
    assert removed_by_stage == [set(range(10, 21)), {30, 42}, {1, 41, 44}, {50}]
    assert [row.doc_id for row in docs.collect() if row.text != texts[row.doc_id]] == [
        32
    ]
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    encoded = STAGES[-1][1](spark, with_clashing_columns(docs), folder).collect()
    assert {row.doc_id for row in encoded if row.round_trip} == set(output_ids)


@pytest.mark.parametrize("name, apply", STAGES)
def test_null_texts_and_empty_tables(spark, folder, name, apply):
    docs = table(
        spark,
        [(100, None, None, None, None), (101, "", "en", "web", 0)],
        DOCUMENTS_SCHEMA,
    )
    output_ids = sorted(row.doc_id for row in apply(spark, docs, folder).collect())
    assert output_ids == {"quality_classifier": [], "near_dedup": [100]}.get(
        name, [100, 101]
    )
    assert apply(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).count() == 0


def test_pipeline_end_to_end(spark, small):
    rows = run(spark, small).collect()
    docs = read_parquet_rows(small, "documents")
    assert (
        0.6 * len(docs)
        < len({row.doc_id for row in rows})
        == len(rows)
        < 0.9 * len(docs)
    )
    assert all(row.round_trip and row.n_tokens > 0 for row in rows)
