"""Synthetic text and edge-case tables for the corpus operator tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, schema):
    """Create a DataFrame with a few partitions, using Arrow to avoid starting Python workers."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or texts numbered by position."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, pairs, "doc_id bigint, text string")


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = "row document chunks lines text_id root found spans score role host list count quality"
    return df.selectExpr("*", *[f"'{name}' as {name}" for name in names.split()])


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
