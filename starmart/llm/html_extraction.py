"""Extract the main article from web pages using per-host consensus on the container path.

Scoring a page in isolation is unreliable: a long list of teasers can outscore a short article.
However, a host generates its pages from a few templates. Each page therefore scores its containers
and votes for the normalised path of the best one. Spark aggregates the votes per host, and a second
pass extracts each article using the consensus paths.

Vote counting shuffles only path checksums, and votes are partially aggregated in each task first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, sha2, struct, unhex

from starmart.llm.html_page import Element, Page
from starmart.llm.support.addresses import extract_host
from starmart.llm.support.batches import (
    map_batches,
    map_texts,
    extend_schema,
    iter_text_chunks,
)
from starmart.llm.support.tables import checkpoint_and_resize
from starmart.operators.frames import aggregate
from starmart.operators.lookup import Lookup, join_lookups, having_keys, anti_join_keys

MIN_VOTES = 2

# Maximum consensus paths in a host's shared list. Above this, paths are looked up per page.
_MAX_INLINE_PATHS = 1_000
_PATHS_BY_CONFIDENCE = (
    "sort_array(collect_set(struct(n_votes / n_pages, n_votes, path)), false).path"
)

# Text weight decays with each ancestor container, so the innermost container scores highest.
# A section is by definition part of a larger whole, so its text decays less.
_DECAY, _SECTION_DECAY = 0.5, 0.9
_ARTICLE_BONUS = 2.0
_TITLE_BONUS = 2.0
_NAME_BONUS = 0.3

_ARTICLE_SCHEMA = pa.schema(
    [("text", pa.string()), ("path", pa.string()), ("by_consensus", pa.bool_())]
)


def extract_articles(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``url``, ``html``).

    The output starts with the ``keep`` columns. ``text`` contains the article's blocks in document
    order, one per line, with character references decoded and whitespace collapsed. A ``<br>`` ends
    a block. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are
    removed. ``path`` identifies the container, and ``by_consensus`` indicates whether it was
    selected by the host's vote.

    A page with no URL, or with none of its host's consensus paths, falls back to its own
    highest-scoring container, taking the first on ties. Null HTML yields empty text. Rows are not
    deduplicated: each duplicate votes and produces an output row.
    """
    host_pages = pages.select(
        struct(*keep).alias("kept"),
        extract_host(col("url")).alias("host"),
        col("html").alias("text"),
    )
    with_paths = _with_consensus_paths(host_pages, find_consensus_paths(pages)).drop(
        "host"
    )
    schema = extend_schema(
        with_paths.select("kept"), "text string, path string, by_consensus boolean"
    )
    return map_batches(with_paths, _extract_article_batches, schema).select(
        "kept.*", *_ARTICLE_SCHEMA.names
    )


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return each host's consensus paths as ``host``, ``path``, ``n_pages`` and ``n_votes``.

    ``n_pages`` counts the pages containing the path, and ``n_votes`` those where it scores highest.
    A path qualifies with at least ``MIN_VOTES`` votes and a majority of the pages that contain it.
    """
    host_pages = pages.select(
        extract_host(col("url")).alias("host"), col("html").alias("text")
    )
    page_votes = map_texts(
        host_pages.dropna(), _compute_path_votes, "best bigint, paths array<bigint>"
    )
    consensus_paths = aggregate(
        page_votes.selectExpr("host", "best", "explode_outer(paths) AS path").groupBy(
            "host", "path"
        ),
        n_pages="count(*)",
        n_votes="count_if(path = best)",
    ).filter(f"n_votes >= {MIN_VOTES} AND 2 * n_votes > n_pages")
    return checkpoint_and_resize(consensus_paths)


def _with_consensus_paths(
    host_pages: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Add a ranked ``winners`` array that includes every consensus path present in the page.

    Hosts with more than ``_MAX_INLINE_PATHS`` consensus paths avoid building a large array and
    copying it to each page. Their pages instead join their own paths to the consensus paths, which
    costs one extra pass over those pages and produces the same articles.
    """
    counts = aggregate(consensus_paths.groupBy("host"), n_winners="count(*)")
    large_hosts = checkpoint_and_resize(
        counts.filter(f"n_winners > {_MAX_INLINE_PATHS}").select("host")
    )
    host_paths = aggregate(
        anti_join_keys(consensus_paths, large_hosts).groupBy("host"),
        winners=_PATHS_BY_CONFIDENCE,
    )
    host_lookup = Lookup(checkpoint_and_resize(host_paths), ["host"])
    if large_hosts.isEmpty():
        return join_lookups(host_pages, host_lookup)

    hashed_pages = host_pages.withColumn("digest", unhex(sha2("text", 256)))
    large_host_pages = having_keys(
        hashed_pages.select("host", "digest", "text").dropna(), large_hosts
    )
    path_arrays = checkpoint_and_resize(
        map_texts(large_host_pages, _extract_container_paths, "paths array<bigint>")
    )
    paths = path_arrays.selectExpr("host", "digest", "explode(paths) AS path")
    matched_paths = join_lookups(
        paths, Lookup(consensus_paths, ["host", "path"])
    ).dropna(subset="n_votes")
    page_paths = checkpoint_and_resize(
        aggregate(matched_paths.groupBy("host", "digest"), own=_PATHS_BY_CONFIDENCE)
    )
    with_paths = join_lookups(
        hashed_pages, host_lookup, Lookup(page_paths, ["host", "digest"])
    )
    return with_paths.select(
        *host_pages.columns, coalesce("winners", "own").alias("winners")
    )


def score_containers(page: Page) -> dict[Element, float]:
    """Score each container as an article candidate, in document order, discounting link text."""
    body = page.elements[0]
    container_of = {body: body}
    in_link = set()
    titled_containers = set()
    for element in page.elements[1:]:
        if element.is_dropped:
            continue
        is_candidate = element.is_container and not element.traits.is_header
        container_of[element] = (
            element if is_candidate else container_of[element.parent]
        )
        if element.tag == "a" or element.parent in in_link:
            in_link.add(element)
        elif element.tag == "h1" and container_of[element] is not body:
            titled_containers.add(container_of[element])

    text_scores = dict.fromkeys(container_of.values(), 0.0)
    for _, element, text in page.pieces:
        if not element.is_dropped:
            text_scores[container_of[element]] += len(text.strip()) * (
                0.01 if element in in_link else 1
            )
    for container in reversed(text_scores):
        if container is not body:
            decay = _SECTION_DECAY if container.tag == "section" else _DECAY
            text_scores[container_of[container.parent]] += (
                decay * text_scores[container]
            )

    def compute_boost(container: Element) -> float:
        features = container.traits
        markup_bonus = (
            _ARTICLE_BONUS * features.is_article
            + _NAME_BONUS * features.looks_like_article
        )
        return 1 + markup_bonus + _TITLE_BONUS * (container in titled_containers)

    return {
        container: score * compute_boost(container)
        for container, score in text_scores.items()
    }


def _compute_path_votes(column: pa.Array) -> dict[str, list]:
    """Return each page's best path and all its container paths. Pages without text do not vote."""
    votes, features_cache = defaultdict(list), {}
    for html in column.to_pylist():
        scores = score_containers(Page(html, features_cache))
        best = max(scores, key=scores.get)
        votes["best"].append(best.path)
        votes["paths"].append(
            list({container.path for container in scores}) if scores[best] else []
        )
    return votes


def _extract_container_paths(column: pa.Array) -> dict[str, list]:
    features_cache = {}
    pages = (Page(html, features_cache) for html in column.to_pylist())
    return {
        "paths": [
            list({container.path for container in score_containers(page)})
            for page in pages
        ]
    }


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        features_cache = {}
        articles = [
            _extract_article(Page(html or "", features_cache), consensus_paths or [])
            for html, consensus_paths in zip(
                chunk["text"].to_pylist(), chunk["winners"].to_pylist()
            )
        ]
        yield pa.record_batch(list(zip(*articles)), _ARTICLE_SCHEMA).add_column(
            0, "kept", chunk["kept"]
        )


def _extract_article(page: Page, consensus_paths: list[int]) -> tuple[str, str, bool]:
    scores = score_containers(page)
    eligible_paths = {
        container.path for container in _find_eligible_containers(page, scores)
    }
    matched_path = next(
        (path for path in consensus_paths if path in eligible_paths), None
    )
    candidates = [
        container for container in scores if matched_path in (None, container.path)
    ]
    best = max(candidates, key=scores.get)
    # An article may be split across sibling containers with the same path, so include them all.
    is_fragment = (
        best.traits.step != best.tag
        and not best.traits.is_article
        and not best.has_title
    )
    fragments = [
        other
        for other in candidates
        if (other.parent, other.path) == (best.parent, best.path)
    ]
    return (
        page.text_within(fragments if is_fragment else [best]),
        best.readable_path(),
        matched_path is not None,
    )


def _find_eligible_containers(page: Page, scores: dict[Element, float]) -> set[Element]:
    """Return the containers that a consensus path may select.

    If the highest-scoring container holds the page title, only that container, its descendants and
    its ancestors are eligible. A match elsewhere is a path collision with another of the host's
    templates.
    """
    best = max(scores, key=scores.get)
    if not best.has_title:
        return set(scores)
    eligible = {best}
    for element in page.elements:
        if element.parent in eligible:
            eligible.add(element)
    while best := best.parent:
        eligible.add(best)
    return eligible.intersection(scores)
