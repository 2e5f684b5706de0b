"""Predefined queries over the corpus operators. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.inputs import InputTables
from daybook.llm.decontamination import find_contamination
from daybook.llm.extraction import extract_main_text
from daybook.llm.frames import assign_fold
from daybook.llm.language_model import score_texts
from daybook.llm.line_dedup import remove_repeated_chunks
from daybook.llm.near_dedup import near_duplicate_classes
from daybook.llm.neighbours import PostingIndex
from daybook.llm.pii import find_personal_data
from daybook.llm.pii_labelers import BASE_KINDS
from daybook.llm.quality import PASS_THRESHOLD, train_classifier
from daybook.llm.tokenization import Tokenizer, encode_documents
from daybook.llm.url_filter import Rule, filter_urls, label_spam_pages

# One fold of the documents is held out from training for model evaluation.
HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

QUERY_VECTOR_STRIDE = 100
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the multi-line passages that appear in an earlier document."""
    return remove_repeated_chunks(_read_documents(spark, sf_dir))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, ads, comments and other boilerplate."""
    extracted_df = extract_main_text(InputTables(spark, sf_dir).table("pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("base_spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(col_name: str) -> Column:
        return F.transform(
            col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        _digest(format_spans("base_spans")).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(_read_documents(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth vector."""
    vectors = InputTables(spark, sf_dir).table("embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_VECTOR_STRIDE == 0)
    return PostingIndex(vectors).search(queries, k=10)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's contaminated words and the benchmark items they match."""
    matches_df = find_contamination(
        _read_documents(spark, sf_dir), InputTables(spark, sf_dir).table("benchmark")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("spans") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation."""
    pages = InputTables(spark, sf_dir).table("pages")
    return filter_urls(pages, label_spam_pages(pages), URL_RULES)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus trigram model, plus a baseline."""
    scores = score_texts(
        _read_documents(spark, sf_dir), ~_is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *scores.columns[2:]
    )


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_documents(_read_documents(spark, sf_dir), Tokenizer())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = _read_documents(spark, sf_dir)
    model = train_classifier(docs, training_labels(spark, sf_dir))
    scored_df = docs.select(
        "doc_id",
        _is_held_out(QUALITY_FOLDS).alias("held_out"),
        model.score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality classifier's training labels, excluding the held-out fold."""
    return (
        InputTables(spark, sf_dir).table("labels").filter(~_is_held_out(QUALITY_FOLDS))
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return InputTables(spark, sf_dir).table("documents").select("doc_id", "text")


def _is_held_out(num_folds: int) -> Column:
    return assign_fold("doc_id", num_folds) == HELD_OUT_FOLD


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)
