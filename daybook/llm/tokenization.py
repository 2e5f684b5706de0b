"""Encode text to SentencePiece token ids and decode ids back to text.

Both are column functions that need no shuffle. Each batch is split into words, and each distinct
word is encoded once. The ids match SentencePiece's own output for both unigram and BPE models.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from daybook.functions.columns import ColumnOrName, as_column
from daybook.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from daybook.llm.frames import make_text_udf, text_or_empty
from daybook.llm.viterbi import UNKNOWN, Lattice, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_Piece = ModelProto.SentencePiece
# Larger slices re-encode fewer words, but each slice needs about 40 times its size in memory.
_SLICE_BYTES = 2 << 20


class Tokenizer:
    """Tokenizer for a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The file is read once, on the driver. Models that normalise text, lack byte fallback or have
    user-defined pieces raise ``ValueError``.
    """

    def __init__(self, model_path: str | Path | None = None):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        model = ModelProto.FromString(path.read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not (trainer.byte_fallback and trainer.split_by_whitespace)
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                f"{path} is not a lossless unigram or BPE model with plain pieces"
            )
        self._encoder = _Encoder(model)
        self._decoder = _Decoder(model)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode a text as token ids without truncation. Null or empty text gives an empty array.

        As in SentencePiece, U+2581 is treated as a space and invalid UTF-8 as U+FFFD.
        """
        encode_udf = make_text_udf(self._encoder, "array<int>", _SLICE_BYTES)
        return encode_udf(F.make_valid_utf8(text_or_empty(text)))

    def decode(self, token_ids: ColumnOrName = "token_ids") -> Column:
        """Decode an array of token ids to text. A null array gives an empty string.

        Control tokens are skipped. Null and out-of-vocabulary ids decode to the unknown token, and
        invalid UTF-8 bytes to U+FFFD.
        """
        decoder = self._decoder

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return decoder(id_lists)

        decoded = F.arrow_udf(decode_batch, "binary")(as_column(token_ids))
        return F.make_valid_utf8(decoded.cast("string"))

    def encode_and_verify(self, text: ColumnOrName = "text") -> Column:
        """Return ``token_ids`` as in ``encode``, and ``round_trip``: whether they decode back."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            is_lossless = pc.equal(decoder(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "round_trip"]
            )

        result_type = "token_ids array<int>, round_trip boolean"
        encode_udf = make_text_udf(encode_and_verify_batch, result_type, _SLICE_BYTES)
        return encode_udf(F.make_valid_utf8(text_or_empty(text)))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for each row of ``docs``.

    Only ``doc_id`` and ``text`` are read. Null and duplicate document ids pass through unchanged.
    """
    encoded_df = docs.select(
        "doc_id", tokenizer.encode_and_verify("text").alias("encoded")
    )
    n_tokens = F.size("encoded.token_ids").cast("long")
    return encoded_df.select("doc_id", n_tokens.alias("n_tokens"), "encoded.*")


def _piece_to_bytes(piece) -> bytes:
    """Return the bytes that a vocabulary piece represents."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        piece.piece.replace(_SPACE_MARK, " ").encode()
        if piece.type == piece.NORMAL
        else b""
    )


class _Encoder:
    """Encodes a batch of texts as lists of token ids."""

    def __init__(self, model):
        vocab = {
            i: piece
            for i, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        }
        self._lattice = Lattice(
            [_piece_to_bytes(piece).decode() for piece in vocab.values()],
            [piece.score for piece in vocab.values()],
            by_merging=model.trainer_spec.model_type == model.trainer_spec.BPE,
        )
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._piece_ids = np.int32(list(vocab))
        self._byte_ids = np.zeros(256, np.int32)
        for token_id, piece in enumerate(model.pieces):
            if piece.type == piece.BYTE:
                self._byte_ids[_piece_to_bytes(piece)[0]] = token_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        data, offsets = flatten_bytes(pc.binary_join_element_wise(prefixes, texts, ""))
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)

        words = to_binary_array(data, word_starts).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_starts, offsets)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[first_word_indices]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, using byte fallback (one id per byte) for unknown characters."""
        data, offsets = flatten_bytes(words)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_starts = np.searchsorted(char_offsets, offsets)
        ends, pieces = self._lattice.cut(
            code_points(data.tobytes().decode()), word_starts
        )

        is_unknown = pieces == UNKNOWN
        token_counts = np.where(
            is_unknown, char_offsets[ends + 1] - char_offsets[ends], 1
        )
        ids = np.repeat(self._piece_ids[pieces], token_counts)
        fallback_indices = concat_ranges(
            char_offsets[ends[is_unknown]], token_counts[is_unknown]
        )
        ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[
            data[fallback_indices]
        ]
        return to_list_array(
            ids, lengths_to_offsets(token_counts)[np.searchsorted(ends, word_starts)]
        )


class _Decoder:
    """Decodes a batch of token id lists to bytes."""

    def __init__(self, model):
        self._size = len(model.pieces)
        self._unknown_id = model.trainer_spec.unk_id
        prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        surfaces = [_piece_to_bytes(piece) for piece in model.pieces]
        surfaces[self._unknown_id] = model.trainer_spec.unk_surface.encode()
        leading_surfaces = [
            surface.removeprefix(prefix) if piece.type == piece.NORMAL else surface
            for surface, piece in zip(surfaces, model.pieces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._is_visible = np.array([surface != b"" for surface in surfaces])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        leading_indices = visible_indices[
            np.searchsorted(visible_indices, offsets[:-1])
        ]
        ids[leading_indices[leading_indices < offsets[1:]]] += self._size
        data, token_offsets = flatten_bytes(self._surfaces.take(ids))
        return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())
