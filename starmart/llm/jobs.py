"""Jobs that run the corpus operators with production parameters, as ``job(spark, data_dir)``.

``data_dir`` contains the following Parquet tables, each stored as ``<name>.parquet``:

``documents``    ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``       ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
``benchmark``    ``item_id``, ``text``: evaluation items that must be excluded from training
``pages``        ``page_id``, ``url``, ``html``
``embeddings``   ``vec_id``, ``embedding``
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starmart.llm import (
    decontamination,
    html_extraction,
    language_id,
    mixing,
    near_duplicates,
    pitman_yor,
    quality,
    top_k,
    toxicity,
)
from starmart.llm.ngram_classifier import NgramClassifier, fit_classifier

# Target share of tokens per language in the training mix.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
N_NEIGHBOURS = 20
QUANTIZATION_SCALE = 64


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sql_statement(name: str) -> str:
    """Load the packaged DuckDB query that defines all or part of a job's expected result."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using CRC32 so any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_language_classifier(docs: DataFrame) -> NgramClassifier:
    """Train a language classifier on the ``lang`` labels of ``docs``."""
    return fit_classifier(docs.selectExpr("doc_id", "text", "lang AS label"))


def to_language_id_input(docs: DataFrame) -> DataFrame:
    """Map documents to the language ID input schema, using ``source`` as the host.

    ``declared`` is null because documents have no markup, and ``lang`` must not leak into the input.
    """
    return docs.selectExpr(
        "doc_id", "text", "source AS url", "STRING(NULL) AS declared"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Each row has a ``page_id`` or a ``doc_id``.

    Pages are classified by their article text, since menus and ads are often in another language.
    """
    docs = read(spark, data_dir, "documents")
    pages = read(spark, data_dir, "pages")
    annotated_pages = pages.withColumn(
        "declared", language_id.extract_declared_language(col("html"))
    )
    articles = html_extraction.extract_articles(
        annotated_pages, keep=["page_id", "url", "declared"]
    )
    texts = articles.unionByName(to_language_id_input(docs), allowMissingColumns=True)
    return language_id.identify_languages(
        texts, fit_language_classifier(docs), ["doc_id", "page_id"]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, holding out 10% from training."""
    scores = pitman_yor.score_documents(
        read(spark, data_dir, "documents"), ~in_fold(10, 0)
    )
    return scores.selectExpr(
        "doc_id", "NOT is_training AS held_out", *scores.columns[2:]
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(col("embedding"), QUANTIZATION_SCALE).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, N_NEIGHBOURS
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different template values."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a quarter of the documents."""
    held_out = in_fold(4, 2)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    scores = quality.score_quality(
        read(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
    )
    return _build_predictions(scores, held_out, "is_good")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that the language mix matches ``TARGET_WEIGHTS``."""
    docs = read(spark, data_dir, "documents")
    return mixing.fit_mixture(
        docs, fit_language_classifier(docs), TARGET_WEIGHTS
    ).rates()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_extraction.extract_articles(read(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "BIGINT(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels.selectExpr("doc_id", "toxic AS label"))
    return _build_predictions(
        toxicity.score_toxicity(docs, model), held_out, "is_toxic"
    )


def _build_predictions(
    scores: DataFrame, held_out: Column, prediction_col: str
) -> DataFrame:
    predicted = col(prediction_col).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
