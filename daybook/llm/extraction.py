"""Extract the main text of web pages with a recurrent block labeller.

Each leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional
LSTM labels the blocks in sequence, using the whole page as context. The model is trained on a
bounded sample and applied to all pages without a shuffle.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName
from daybook.llm.frames import bounded_sample, make_text_udf, text_or_empty
from daybook.llm.html_blocks import (
    NUM_FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from daybook.llm.lstm import SequenceLabeller
from daybook.llm.page_layouts import LayoutGenerator, labelled_by_markup


def train_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 200_000,
    layouts: int = 1500,
) -> SequenceLabeller:
    """Train a labeller on a sample of ``html`` and ``layouts`` synthetic pages using its words.

    The sample contains at most ``sample_size`` distinct pages of up to ``max_page_bytes`` each.
    If it is empty, the labeller still learns page structure from the synthetic pages.
    """
    pages = pages.select(F.make_valid_utf8(text_or_empty("html")).alias("html"))
    small_pages = pages.filter(F.octet_length("html") <= max_page_bytes)
    sample = bounded_sample(small_pages, sample_size, "html")["html"].to_pylist()
    words = [
        word
        for page in sample
        for block in extract_text_blocks(page)
        for word in block.text.split()
    ]
    generator = LayoutGenerator(words)
    examples = [*filter(None, map(labelled_by_markup, sample))]
    examples += [generator.example() for _ in range(layouts)]
    blocks, labels = zip(*examples)
    lengths = np.array([len(page) for page in blocks])
    is_main = np.concatenate(labels).astype(bool)
    return SequenceLabeller(NUM_FEATURES).fit(
        extract_block_features(blocks), lengths, is_main
    )


def main_text(labeller: SequenceLabeller, html: ColumnOrName = "html") -> Column:
    """Return each page's main-content blocks in document order, joined by newlines.

    Character references are decoded, whitespace within a block is collapsed, and ``br`` ends a
    block. Pages may have any length or nesting depth. Null, empty and textless pages produce an
    empty string, and identical pages produce identical output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        pages = [extract_text_blocks(source) for source in html_batch.to_pylist()]
        lengths = np.array([len(page) for page in pages])
        labels = np.split(
            labeller.label(extract_block_features(pages), lengths), np.cumsum(lengths)
        )
        main_blocks = map(compress, pages, labels)
        return pa.array(
            ["\n".join(block.text for block in page) for page in main_blocks],
            pa.string(),
        )

    return make_text_udf(extract_batch, "string")(
        F.make_valid_utf8(text_or_empty(html))
    )


def extract_main_text(
    pages: DataFrame, labeller: SequenceLabeller | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's ``main_text``, replacing any existing one."""
    return pages.withColumn("text", main_text(labeller or train_labeller(pages)))
