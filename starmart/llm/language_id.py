"""Bayesian language identification from a document's text, declared language and URL.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | URL)

- The text likelihood comes from an ``NgramClassifier``, with uniform noise as an extra class that
  represents all unknown languages.
- The confusion matrix of declared versus detected languages is estimated from the corpus, so a
  template that declares "en" on every page carries little weight.
- The prior is smoothed hierarchically: corpus, top-level domain (TLD), site, host. A country-code
  TLD also boosts that country's language. A document's own votes are subtracted from its TLD, site
  and host counts (leave-one-out).

All counts are soft counts: sums of the text-only probabilities (``votes``), computed by grouped
aggregation over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starmart.llm.ngram_classifier import NgramClassifier, softmax
from starmart.llm.support.addresses import (
    extract_host,
    extract_registered_domain,
    extract_tld,
)
from starmart.llm.support.batches import to_list_array, map_texts
from starmart.llm.support.tables import checkpoint_and_resize
from starmart.llm.support.text import TextBatch
from starmart.operators.lookup import Lookup, join_lookups

UNDETERMINED = "und"
MIN_PROBABILITY = 0.65

# Primary language for each country-code TLD that is mostly used by the country's residents.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
# Prior odds multiplier for the primary language of a country-code TLD.
_SUFFIX_ODDS = 20.0
# Weight of the parent level's prior, expressed as a number of documents at the child level.
_PRIOR_PSEUDOCOUNT = 5.0
# Assumed accuracy of declared languages, before updating with corpus counts.
_DECLARATION_ACCURACY = 0.8
# Uniform probability mass added to the prior so that no host can rule out a language.
_SMOOTHING_WEIGHT = 0.02

_DOMAIN_LEVELS = ("suffix", "site", "host")
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


def extract_declared_language(html: Column) -> Column:
    """Extract ``<html lang>``, falling back to the Content-Language meta tag, then to null."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    return coalesce(*matches)


def identify_languages(
    df: DataFrame,
    model: NgramClassifier,
    keys: Sequence[str] = ("doc_id",),
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Predict the language of each row in ``df`` (``keys``, ``text``, ``url``, ``declared``).

    Returns the key columns, ``language``, its ``probability``, and ``text_language``, the
    text-only prediction. The language is ``und`` if the text is null, has no letters or matches no
    known language, or if no language reaches ``min_probability``. Ties are broken alphabetically
    by label. A null URL or a null or unknown declared language contributes no evidence. Duplicate
    rows are all counted, and each gets a result.
    """
    languages = [*model.labels, UNDETERMINED]
    evidence_df = checkpoint_and_resize(_compute_text_evidence(df, model, keys))
    scorable_df = evidence_df.filter("has_letters")
    host_votes_df = checkpoint_and_resize(
        _sum_votes(scorable_df, ["declared", *_DOMAIN_LEVELS], len(languages))
    )

    votes_by_declared = dict(
        _sum_votes(host_votes_df, ["declared"], len(languages)).collect()
    )
    corpus_counts = sum(
        map(np.array, votes_by_declared.values()), np.ones(len(languages))
    )
    tld_language = try_element_at(_literal_map(SUFFIX_LANGUAGES), "suffix")
    tld_odds = [
        when(tld_language == language, _SUFFIX_ODDS).otherwise(1.0)
        for language in languages
    ]
    scored_df = join_lookups(
        evidence_df,
        Lookup(_aggregate_votes_by_host(host_votes_df, len(languages)), ["host"]),
    )
    scored_df = _with_normalized(
        scored_df,
        "prior",
        _elementwise_product(lit(corpus_counts.tolist()), array(*tld_odds)),
    )
    for level in _DOMAIN_LEVELS:
        leave_one_out_sql = (
            f"zip_with({level}_votes, votes, (sum, own) -> greatest(sum - own, 0))"
        )
        smoothed_sql = f"zip_with({leave_one_out_sql}, prior, (seen, share) -> seen + {_PRIOR_PSEUDOCOUNT}D * share)"
        scored_df = _with_normalized(
            scored_df, "prior", coalesce(expr(smoothed_sql), "prior")
        )

    prior = transform("prior", lambda p: p + _SMOOTHING_WEIGHT / len(languages))
    declared_likelihoods = _declaration_likelihoods(model.labels, votes_by_declared)
    scored_df = _with_normalized(
        scored_df,
        "posterior",
        _elementwise_product(
            _elementwise_product(prior, declared_likelihoods), col("votes")
        ),
    )

    def predict_language(probabilities_col: str, threshold: float) -> Column:
        max_probability = array_max(probabilities_col)
        label = element_at(
            lit(languages),
            array_position(probabilities_col, max_probability).cast("int"),
        )
        return when(
            col("has_letters") & (max_probability >= threshold), label
        ).otherwise(UNDETERMINED)

    result_df = scored_df.select(
        "keys.*",
        predict_language("posterior", min_probability).alias("language"),
        expr("IF(has_letters, array_max(posterior), 0D) AS probability"),
        predict_language("votes", 0).alias("text_language"),
    )
    # Checkpoint to block predicate pushdown: a downstream filter expression would otherwise grow
    # severalfold at each level of the hierarchy.
    return checkpoint_and_resize(result_df)


def _compute_text_evidence(
    df: DataFrame, model: NgramClassifier, keys: Sequence[str]
) -> DataFrame:
    """Compute the posterior's inputs and drop the text. ``votes`` holds text-only probabilities."""

    def classify(text_array: pa.Array) -> dict[str, object]:
        log_likelihoods = model.log_likelihoods(TextBatch.of(text_array))
        votes = softmax(np.column_stack([log_likelihoods, np.zeros(len(text_array))]))
        votes_array = to_list_array(
            votes.ravel(), np.full(len(text_array), votes.shape[1])
        )
        return {"votes": votes_array, "has_letters": log_likelihoods.any(axis=1)}

    primary_subtag = lower(
        regexp_extract(col("declared").cast("string"), "[a-zA-Z]+", 0)
    )
    projected_df = df.select(
        struct(*keys).alias("keys"),
        "text",
        extract_host(col("url")).alias("host"),
        when(primary_subtag.isin(*model.labels), primary_subtag).alias("declared"),
    )
    return map_texts(
        projected_df, classify, "votes array<double>, has_letters boolean"
    ).withColumns(
        {
            "site": extract_registered_domain(col("host")),
            "suffix": extract_tld(col("host")),
        }
    )


def _sum_votes(df: DataFrame, group_cols: Sequence[str], n_languages: int) -> DataFrame:
    sums = (F.sum(col("votes")[index]) for index in range(n_languages))
    return df.groupBy(*group_cols).agg(array(*sums).alias("votes"))


def _aggregate_votes_by_host(host_votes_df: DataFrame, n_languages: int) -> DataFrame:
    """Return one checkpointed row per ``host`` with its suffix, site and host vote totals."""

    def sum_by_level(level: str, *extra_group_cols: str) -> DataFrame:
        votes_df = _sum_votes(
            host_votes_df.dropna(subset="host"), [level, *extra_group_cols], n_languages
        )
        return votes_df.withColumnRenamed("votes", f"{level}_votes")

    parent_lookups = [
        Lookup(sum_by_level(level), [level]) for level in ("site", "suffix")
    ]
    return checkpoint_and_resize(
        join_lookups(sum_by_level("host", "site", "suffix"), *parent_lookups).drop(
            "site", "suffix"
        )
    )


def _declaration_likelihoods(
    labels: Sequence[str], votes_by_declared: dict[str | None, list]
) -> Column:
    """Return P(declared | language) for every language, from the corpus confusion matrix."""
    n_labels = len(labels)
    no_evidence = lit([1.0] * (n_labels + 1))
    if not labels:
        return no_evidence
    prior_confusion = (
        _DECLARATION_ACCURACY * np.eye(n_labels, n_labels + 1)
        + (1 - _DECLARATION_ACCURACY) / n_labels
    )
    counts = np.array(
        [votes_by_declared.get(label, [0] * (n_labels + 1)) for label in labels]
    )
    counts = counts + _PRIOR_PSEUDOCOUNT * prior_confusion
    likelihoods = dict(zip(labels, (counts / counts.sum(axis=0)).tolist()))
    return coalesce(try_element_at(_literal_map(likelihoods), "declared"), no_evidence)


def _literal_map(mapping: dict) -> Column:
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _with_normalized(df: DataFrame, name: str, weights: Column) -> DataFrame:
    """Set column ``name`` to ``weights`` normalized to sum to 1.

    Separate projections prevent Spark from recomputing ``weights`` for each array element.
    """
    return (
        df.withColumn(name, weights)
        .withColumn("total", aggregate(name, lit(0.0), lambda acc, x: acc + x))
        .withColumn(name, transform(name, lambda x: x / col("total")))
    )
