"""Record linkage for entities that reappear under a new code without declaring their former one.

A leaver is a retired code and a newcomer is a new one. A pair's score depends only on which of
its traits match, so leavers are grouped once per blocking key instead of being joined to every
similar newcomer. Each block contributes one representative candidate, and its other members,
which match equally well, are counted in ``n_rivals``. The cost therefore stays linear under heavy
skew, even if a third of the entities share the same name and location.

Match weights are learned from the newcomers that do declare their former code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from starmart.functions.sql import column_list
from starmart.operators.frames import aggregate
from starmart.operators.history import Timeline, latest_per_key
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.regression import fit_logistic
from starmart.runtime import materialize, run_concurrently

# Derived trait that matches when the new code starts in the period right after the old one ends.
_HANDOVER = "handover"


@dataclass(frozen=True)
class LinkageConfig:
    """Rules for matching a new code's first report to a retired code's last report.

    ``traits`` are named SQL expressions over a report's ``columns`` and earlier traits. A candidate
    must match on all traits of one of the ``anchors``, and may match on any of the ``details``.
    """

    columns: Sequence[str]
    traits: Mapping[str, str]
    anchors: Sequence[Sequence[str]]
    details: Sequence[str]

    @property
    def patterns(self) -> list[tuple[str, ...]]:
        """Return every combination of traits on which a candidate may match."""
        optional = [*self.details, _HANDOVER]
        subsets = [
            combo
            for n in range(len(optional) + 1)
            for combo in combinations(optional, n)
        ]
        return [(*anchor, *subset) for anchor in self.anchors for subset in subsets]

    @property
    def features(self) -> list[str]:
        trait_names = dict.fromkeys(
            trait for pattern in self.patterns for trait in pattern
        )
        match_exprs = [
            f"coalesce(new.{trait} = old.{trait}, false)" for trait in trait_names
        ]
        return [*match_exprs, "floor(2 * log2(n_rivals + 1))"]


def find_successions(
    reports: DataFrame,
    timeline: Timeline,
    former_code_col: str,
    config: LinkageConfig,
    threshold: float = 0.5,
) -> DataFrame:
    """Link each new ``code`` without a declared predecessor to its likely ``former_code``.

    Returns one row per link, with the ``period`` of the change, the ``gap`` since the former code
    was last seen, ``n_rivals`` and ``probability``. Links are one-to-one, and retired codes that
    already have a declared successor are excluded.
    """
    newcomers, leavers = _find_new_and_retired_codes(
        reports, timeline, former_code_col, config
    )
    # A declared predecessor is a usable label only if it ended before the new code started.
    end_lookup = Lookup(
        leavers.drop("old").toDF("declared", "declared_end"), ["declared"]
    )
    newcomers = materialize(join_lookups(newcomers, end_lookup))
    labeled = newcomers.filter("declared_end < born")
    unlabeled = newcomers.filter("declared IS NULL")
    declared_codes = labeled.selectExpr("declared AS former_code")
    unlinked = materialize(
        leavers.join(declared_codes.distinct(), "former_code", "left_anti")
    )

    # Retired codes with a declared successor are used for training only. They are neither scored
    # as candidates nor counted in n_rivals for unlabeled codes.
    training_pairs, candidate_pairs = run_concurrently(
        reports.sparkSession,
        [
            partial(_generate_candidate_pairs, labeled, leavers, config.patterns),
            partial(_generate_candidate_pairs, unlabeled, unlinked, config.patterns),
        ],
    )
    model = fit_logistic(training_pairs, config.features, "former_code = declared")
    scored = candidate_pairs.selectExpr(
        "code",
        "former_code",
        "born AS period",
        "gap",
        "n_rivals",
        f"{model.probability} AS score",
    )
    best_matches = materialize(
        latest_per_key(scored, ["code"], ["score", "former_code"])
    )

    # Every labeled code has a predecessor but many unlabeled ones do not, so rescale the odds.
    n_unlabeled = unlabeled.count()
    prior = (best_matches.selectExpr("sum(score)").first()[0] or 0.0) / max(
        n_unlabeled, 1
    )
    probability = f"try_divide({prior!r}D * score, {prior!r}D * score + (1 - score))"
    links = latest_per_key(best_matches, ["former_code"], ["score", "code"])
    calibrated = links.selectExpr("* EXCEPT (score)", f"{probability} AS probability")
    return calibrated.filter(f"probability >= {threshold}")


def _find_new_and_retired_codes(
    reports: DataFrame, timeline: Timeline, former_code_col: str, config: LinkageConfig
) -> list[DataFrame]:
    """Return the codes that start after the first period and those that end before the last."""
    sort_key = f"struct({column_list([timeline.period, *timeline.order_by])})"
    report_struct = f"struct({column_list(config.columns)})"
    has_predecessor = f"{former_code_col} != {timeline.entity}"
    per_code = aggregate(
        timeline.placed(reports).groupBy(timeline.entity),
        born=f"min({timeline.period})",
        ended=f"max({timeline.period})",
        new=f"min_by({report_struct}, {sort_key})",
        old=f"max_by({report_struct}, {sort_key})",
        declared=f"min_by({former_code_col}, {sort_key}) FILTER (WHERE {has_predecessor})",
    )
    spans = materialize(per_code.withColumnRenamed(timeline.entity, "code"))
    start, end = spans.selectExpr(
        "coalesce(min(born), 0)", "coalesce(max(ended), 0)"
    ).first()
    newcomers = spans.filter(f"born > {start}").select(
        "code", "born", "declared", "new"
    )
    leavers = spans.filter(f"ended < {end}").selectExpr(
        "code AS former_code", "ended", "old"
    )
    return run_concurrently(
        reports.sparkSession,
        [
            partial(
                _materialize_features,
                newcomers,
                "new",
                {**config.traits, _HANDOVER: "born"},
            ),
            partial(
                _materialize_features,
                leavers,
                "old",
                {**config.traits, _HANDOVER: "ended + 1"},
            ),
        ],
    )


def _materialize_features(
    rows: DataFrame, report: str, traits: Mapping[str, str]
) -> DataFrame:
    """Replace the struct column ``report`` with a struct of its traits and materialize the rows."""
    other_cols = [name for name in rows.columns if name != report]
    derived = rows.select(*other_cols, f"{report}.*").selectExpr(
        *other_cols, *(f"{sql} AS {name}" for name, sql in traits.items())
    )
    return materialize(
        derived.selectExpr(*other_cols, f"struct({column_list(traits)}) AS {report}")
    )


def _generate_candidate_pairs(
    newcomers: DataFrame, leavers: DataFrame, patterns: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each new code with the earliest retired code in every block that it matches."""
    blocks = aggregate(
        _build_blocking_keys(leavers, "former_code", "old", patterns).groupBy(
            "match_key"
        ),
        former_code=f"min_by(former_code, struct({_HANDOVER}, former_code))",
        n_rivals="count(*) - 1",
    )
    newcomer_keys = _build_blocking_keys(newcomers, "code", "new", patterns)
    matches = join_lookups(
        newcomer_keys, Lookup(materialize(blocks), ["match_key"])
    ).dropna()
    distinct_pairs = aggregate(
        matches.groupBy("code", "former_code"), n_rivals="min(n_rivals)"
    )
    pairs = join_lookups(
        materialize(distinct_pairs),
        Lookup(newcomers, ["code"]),
        Lookup(leavers, ["former_code"]),
    )
    return materialize(
        pairs.selectExpr("*", "try_subtract(born, ended) AS gap").filter("gap > 0")
    )


def _build_blocking_keys(
    rows: DataFrame, code_col: str, traits: str, patterns: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one hashed blocking key per code and pattern, skipping patterns with a null trait."""
    hashes = []
    for index, pattern in enumerate(patterns):
        values = [f"{traits}.{name}" for name in pattern]
        is_complete = " AND ".join(f"{value} IS NOT NULL" for value in values)
        hashes.append(
            f"IF({is_complete}, xxhash64({index}, {', '.join(values)}), NULL)"
        )
    key_expr = f"explode(array({', '.join(hashes)})) AS match_key"
    return rows.selectExpr(code_col, f"{traits}.{_HANDOVER}", key_expr).filter(
        "match_key IS NOT NULL"
    )
