"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from daybook.llm.queries import sentencepiece_tokens
from daybook.llm.tokenization import DEFAULT_MODEL, Tokenizer, encode_documents
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    documents,
    generate_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b\n c\td ",
    " " * 70 + "x",
    "a\x00b\r\n",
    "Ａ① 梦\U0001f9ff",
]
EDGE_CASE_TEXTS += [
    "<s><0x41>",
    "-" * 333,
    "a" * 5001,
    "ababab" * 50,
    generate_text("long", 100_000),
]


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def generate_random_texts(library, count):
    """Concatenate random vocabulary pieces so that merges compete across piece boundaries."""
    rng = random.Random(0)
    id_limits = [rng.choices([600, 32_000], k=20) for _ in range(count)]
    return library.decode(
        [
            [rng.randrange(259, limit) for limit in text_limits]
            for text_limits in id_limits
        ]
    )


def test_query_matches_sentencepiece_ids_without_shuffle(spark, medium, library):
    result = sentencepiece_tokens(spark, medium)
    assert "Exchange" not in get_physical_plan(result)
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_parquet_rows(medium, "documents")
    }
    rows = result.toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_edge_case_texts_round_trip(spark, tokenizer, library):
    texts = EDGE_CASE_TEXTS + generate_random_texts(library, 3000)
    encoded = documents(spark, texts).select(
        "doc_id", tokenizer.encode().alias("token_ids")
    )
    rows = encoded.withColumn("text", tokenizer.decode()).toArrow().sort_by("doc_id")
    assert rows["token_ids"].to_pylist() == library.encode(texts)
    assert rows["text"].to_pylist() == texts


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, model_path, library, tmp_path
):
    # The synthetic scores are multiples of a power of two, so their floating-point sums are exact.
    model = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces[259:]:
        piece.score = -rng.randrange(64, 256) / 16
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = EDGE_CASE_TEXTS[:-1] + generate_random_texts(library, 500)
    rows = (
        encode_documents(documents(spark, texts), Tokenizer(path))
        .toArrow()
        .sort_by("doc_id")
    )
    assert rows["token_ids"].to_pylist() == SentencePieceProcessor(str(path)).encode(
        texts
    )


def test_decode_handles_special_and_invalid_ids(spark, tokenizer, library):
    id_lists = [[1, 264, 264, 2], [0, 264], [264, 3 + 0xFF, 264], []]
    rows = [*enumerate(id_lists), (4, None), (5, [264, None, -1, 32_000])]
    decoded = table(spark, rows, "id int, token_ids array<int>").select(
        "id", tokenizer.decode()
    )
    expected = [*library.decode(id_lists), "", library.decode([264, 0, 0, 0])]
    assert [text for _, text in sorted(decoded.collect())] == expected


def test_encode_documents_handles_edge_case_rows(spark, tokenizer):
    docs = with_clashing_columns(
        documents(spark, [(None, None), (1, "a"), (1, "a"), (2, "a▁a")])
    )
    expected = [
        (None, 0, [], True),
        *[(1, 1, [264], True)] * 2,
        (2, 2, [264] * 2, False),
    ]
    assert list(map(tuple, encode_documents(docs, tokenizer).collect())) == expected
    assert encode_documents(documents(spark, []), tokenizer).count() == 0
    assert encode_documents(documents(spark, [""]), tokenizer).first().token_ids == []


def test_rejects_model_with_lossy_normalization(model_path, tmp_path):
    model = ModelProto.FromString(model_path.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        Tokenizer(path)
