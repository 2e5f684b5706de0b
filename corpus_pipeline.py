"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``,
``labels`` and ``benchmark``. All but the last return the columns of ``documents`` and ignore any
others. See each stage's operator for how it handles null and empty texts, null ids, duplicate rows
and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.inputs import InputTables
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.line_dedup import remove_repeated_chunks
from daybook.llm.near_dedup import drop_near_duplicates
from daybook.llm.quality import train_classifier
from daybook.llm.queries import training_labels
from daybook.llm.tokenization import Tokenizer, encode_documents
from daybook.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and drop documents below its threshold."""
    corpus = InputTables(spark, sf_dir).table("documents")
    model = train_classifier(corpus, training_labels(spark, sf_dir))
    return model.keep_passing(docs.select(DOCUMENT_COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and drop documents that become blank as a result."""
    cleaned_df = remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS))
    is_changed = F.col("removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    filtered_df = cleaned_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    benchmark = InputTables(spark, sf_dir).table("benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids round-trip to the original text."""
    return encode_documents(docs, Tokenizer())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    docs = InputTables(spark, sf_dir).table("documents")
    for index, (_, stage_fn) in enumerate(STAGES):
        docs = stage_fn(spark, materialize(docs) if index else docs, sf_dir)
    return docs
