"""Deduplicate passages of lines across a corpus using only built-in Spark functions.

Texts are split by content-defined chunking, with a boundary at each local minimum of a rolling hash
over the line hashes. A boundary depends on only a few neighbouring lines, so a passage is chunked
the same way wherever it occurs. Chunk hashes identify candidate duplicates, and only those are
compared byte for byte.

Passages rarely align with chunk boundaries, so their leading and trailing lines share chunks with
other text. For long passages, these residual lines are compared and removed as separate small
chunks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.frames import join_with_size_hint
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

_LOCATION_COLUMNS = ["document", "start", "length"]


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2, passage_words: int | None = 50
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence of each.

    The rolling hash covers ``window`` lines. Chunks have at least ``min_lines`` lines and about
    ``2 * min_lines - 1`` on average; those with fewer than ``min_lines`` non-blank lines are
    skipped. A repeated run of lines with more than ``passage_words`` words is removed in full,
    regardless of chunk boundaries and even if it is a single line; pass None to keep its residual
    lines. The first occurrence is the earliest one in the document with the smallest ``doc_id``.
    Null ids sort first, and different texts with the same id are ordered by hash.

    Every row is returned, with ``n_lines`` (before removal) and ``removed_lines`` added, replacing
    any existing columns with those names. Null and empty texts are unchanged and have zero lines.
    Rows with the same id and text count as one document and get the same result. There is no limit
    on text length.
    """
    if window < 1 or min_lines < 2:
        raise ValueError("window must be at least 1 and min_lines at least 2")
    doc_key = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")
    )
    rows = docs.select(doc_key.alias("document"), F.struct("*").alias("row"))
    texts = rows.select("document", F.col("row.text").alias("text"))

    duplicates = materialize(_repeats(line_chunks(texts, window, min_lines)))
    if passage_words is not None:
        duplicates = duplicates.unionByName(
            _find_residual_chunks(texts, duplicates, passage_words)
        )
    candidates = materialize(
        duplicates.select(
            F.inline(F.array(F.struct(*_LOCATION_COLUMNS), "first"))
        ).distinct()
    )
    first_occurrences = _first_occurrences(_attach_chunks(texts, candidates, "inner"))
    to_remove = materialize(
        candidates.join(first_occurrences, _LOCATION_COLUMNS, "left_anti")
    )

    removed = F.array_distinct(F.flatten(F.transform("chunks", _line_numbers))).alias(
        "removed"
    )
    annotated_rows = _attach_chunks(rows, to_remove, "left").select(
        "row", removed, _lines(F.col("row.text")).alias("lines")
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        _remaining_text()
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField(
            "n_lines", F.when(F.col("row.text") != "", F.size("lines")).otherwise(0)
        )
        .withField("removed_lines", F.coalesce(F.array_size("removed"), F.lit(0)))
    )
    return annotated_rows.select(F.inline(F.array(row)))


def line_chunks(texts: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Chunk each ``document``, returning 0-based ``start``, ``length`` in lines, ``chunk_hash``."""
    lines, hashes, rolling, boundaries = map(
        F.col, ("lines", "hashes", "rolling", "cuts")
    )

    def rolling_hash(_: Column, index: Column) -> Column:
        """Compute a gear hash, shifting each line's hash left by its lag."""
        lagged = [
            F.coalesce(F.get(hashes, index - lag), F.lit(0)) for lag in range(window)
        ]
        shifted = [F.shiftleft(line_hash, lag) for lag, line_hash in enumerate(lagged)]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted)

    def detect_boundary(value: Column, index: Column) -> Column:
        neighbours = [
            F.get(rolling, index + i) for i in range(1 - min_lines, min_lines) if i
        ]
        in_bounds = (index + 1).between(min_lines, F.size(rolling) - min_lines)
        return F.when(in_bounds & (value < F.least(*neighbours)), index + 1)

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
        chunk_lines = F.slice(lines, start + 1, end - start)
        num_non_blank = F.size(F.filter(chunk_lines, lambda line: line.rlike(r"\S")))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.xxhash64(F.slice(hashes, start + 1, end - start)).alias("chunk_hash"),
            (num_non_blank >= min_lines).alias("is_removable"),
        )

    inner_boundaries = F.array_compact(F.transform(rolling, detect_boundary))
    return (
        texts.select("document", _lines(F.col("text")).alias("lines"))
        .withColumn("hashes", F.transform(lines, lambda line: F.xxhash64(line)))
        .withColumn("rolling", F.transform(hashes, rolling_hash))
        .withColumn("cuts", F.concat(inner_boundaries, F.array(F.size(lines))))
        # A plain inline would make Spark infer a filter that recomputes these expressions.
        .select("document", F.inline_outer(F.transform(boundaries, build_chunk)))
        .filter("is_removable")
        .drop("is_removable")
    )


def _repeats(chunks: DataFrame) -> DataFrame:
    """Return chunks whose hash occurred earlier, with the location of its ``first`` occurrence."""
    chunks = materialize(chunks)
    loc = F.struct(*_LOCATION_COLUMNS)
    hashes = chunks.groupBy("chunk_hash").agg(
        F.min(loc).alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup_join(chunks, hashes.filter(F.col("n") > 1), "chunk_hash")
    return duplicates.filter(loc != F.col("first")).drop("chunk_hash", "n")


def _find_residual_chunks(
    texts: DataFrame, duplicates: DataFrame, passage_words: int
) -> DataFrame:
    """Find small chunks of long repeated passages that ``duplicates`` does not fully cover.

    A passage is a maximal run of lines in which every adjacent pair has occurred earlier.
    """
    # These window partitions contain at most two rows per line of a single document.
    position_window = Window.partitionBy("document", "length").orderBy("start")
    passage = Window.partitionBy("document", "length", "passage")
    word_count = F.min_by("own_words", "start").over(passage) + F.sum(
        "next_words"
    ).over(passage)
    line_number = F.explode(_line_numbers(F.struct("start", "length"))).alias("line")
    return (
        _repeats(_small_chunks(texts, passage_words))
        .distinct()
        .withColumn("passage", F.col("start") - F.row_number().over(position_window))
        .withColumn("words", word_count)
        .filter(F.col("words") > passage_words)
        .select(*duplicates.columns, line_number)
        .join(
            duplicates.select("document", line_number),
            ["document", "line"],
            "left_anti",
        )
        .drop("line")
    )


def _small_chunks(texts: DataFrame, passage_words: int) -> DataFrame:
    """Return a chunk for each adjacent line pair and each line over ``passage_words`` words."""

    def summarise_line(line: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(r"\S+"))
        return F.struct(F.xxhash64(line).alias("hash"), word_count.alias("words"))

    def build_chunk(next_words: Column, *hash_cols: str) -> Column:
        length = F.lit(len(hash_cols))
        chunk_hash = F.xxhash64(*hash_cols)
        return F.struct(
            length.alias("length"),
            chunk_hash.alias("chunk_hash"),
            next_words.alias("next_words"),
        )

    def pair_with_next(line: Column, start: Column) -> Column:
        next_line = F.get("lines", start + 1)
        return F.struct(
            start.alias("start"), line.alias("own"), next_line.alias("next")
        )

    pair = F.when(
        F.isnotnull("next"), build_chunk(F.col("next.words"), "own.hash", "next.hash")
    )
    single_line = F.when(
        F.col("own.words") > passage_words, build_chunk(F.lit(0), "own.hash")
    )
    own_words = F.col("own.words").alias("own_words")
    return (
        texts.select(
            "document",
            F.transform(_lines(F.col("text")), summarise_line).alias("lines"),
        )
        .select("document", F.inline_outer(F.transform("lines", pair_with_next)))
        .select("document", "start", own_words, F.inline(F.array(pair, single_line)))
        .filter(F.isnotnull("length"))
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_numbers(chunk: Column) -> Column:
    return F.sequence(chunk.start, chunk.start + chunk.length - 1)


def _attach_chunks(rows: DataFrame, chunks: DataFrame, how: str) -> DataFrame:
    """Join each document to an array of its ``chunks``, sorted by position."""
    sorted_chunks = F.sort_array(F.collect_set(F.struct("start", "length"))).alias(
        "chunks"
    )
    chunks_by_doc = chunks.groupBy("document").agg(sorted_chunks)
    return join_with_size_hint(rows, chunks_by_doc, chunks.count(), "document", how)


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first location of each distinct byte sequence among the attached chunks."""

    def add_content(chunk: Column) -> Column:
        content = F.array_join(F.slice("lines", chunk.start + 1, chunk.length), "\n")
        return chunk.withField("content", content.cast("binary"))

    # Explode a single-element array so each text is split once rather than once per chunk.
    lines = F.explode(F.array(_lines(F.col("text")))).alias("lines")
    contents = texts.select("document", "chunks", lines).select(
        "document", F.inline_outer(F.transform("chunks", add_content))
    )
    first_location = F.min(F.struct(*_LOCATION_COLUMNS)).alias("first")
    return contents.groupBy("content").agg(first_location).select("first.*")


def _remaining_text() -> Column:
    """Rebuild the text from the ``lines`` whose indices are not in ``removed``."""
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return F.array_join(
        F.transform(F.sort_array(kept_indices), lambda i: F.get("lines", i)), "\n"
    )
