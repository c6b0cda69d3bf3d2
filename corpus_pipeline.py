"""Five-stage pipeline that builds a training mix from raw documents. Part of ``starmart.llm``.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output.
``sf_dir`` is the directory of tables described in ``starmart.llm.jobs``. Every stage returns
complete input rows and preserves all columns, regardless of their names.

The three middle stages filter by ``doc_id``, so they drop rows where it is null. Null text is
treated as empty: it passes the toxicity filter but is dropped by language identification.
Duplicate rows are kept or dropped together until the near-duplicate stage deduplicates them.
Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <target>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.llm import (
    decontamination,
    jobs,
    language_id,
    mixing,
    near_duplicates,
    toxicity,
)
from starmart.llm.support.tables import exclude_docs
from starmart.runtime import new_scratch_path, session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated words."""
    labels = jobs.read(spark, sf_dir, "labels").selectExpr("doc_id", "toxic AS label")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages."""
    predictions = language_id.identify_languages(
        jobs.to_language_id_input(docs), jobs.fit_language_classifier(docs)
    )
    return exclude_docs(
        docs, predictions.filter(col("language") == language_id.UNDETERMINED)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_docs(
        docs, decontamination.find_matches(docs, jobs.read(spark, sf_dir, "benchmark"))
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target language weights."""
    return mixing.fit_mixture(
        docs, jobs.fit_language_classifier(docs), jobs.TARGET_WEIGHTS
    ).apply(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix, materializing each stage as Parquet in the shared directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
