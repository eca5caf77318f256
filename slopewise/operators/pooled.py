"""Recommenders for the piste catalogue, based on visits aggregated across all users.

Inputs are complete piste records with ``features`` and ``visits``. The visit log is aggregated to
one count per piste before any join, so its size and skew affect only the first scan.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.vectors import element_columns, squared_distance_to
from slopewise.models.registry import Model
from slopewise.models.scoring import REGRESSION_WIDTH, prediction
from slopewise.operators.features import FEATURE_WIDTH
from slopewise.operators.history import dominant_cluster, sum_features, with_profile
from slopewise.operators.neighbors.exact import nearest
from slopewise.operators.ranking import number_rows, top_rows
from slopewise.operators.sampling import sample_rows_per_group, random_order_expr
from slopewise.session import repartition_across_cores, checkpoint

HABIT_FEATURES = tuple(f"data{number}" for number in range(1, REGRESSION_WIDTH + 1))
HABIT_SAMPLE_PER_CLASS = 200

# Inclusive range of habit scores that count as a match; a skied piste's label is 1.
HABIT_BAND = (0.7, 1.3)

_TILE_PISTES = 128


def pooled_profile(pistes: DataFrame, width: int = FEATURE_WIDTH) -> list[float] | None:
    """Return the mean feature vector over all visits, or ``None`` if there are no visits."""
    totals = with_profile(
        sum_features(pistes.filter("visits > 0"), [], width)
    ).collect()[0]
    return totals.profile if totals.visits else None


def recommend_by_distance(
    pistes: DataFrame, not_skied_only: bool, count: int
) -> DataFrame:
    """Return the pistes with the smallest non-null ``distance``, with their ``rank``."""
    candidates = _filter_candidates(pistes, not_skied_only).filter(
        "distance IS NOT NULL"
    )
    return top_rows(candidates, [], "distance, id", count)


def with_distance(pistes: DataFrame, profile: list[float] | None) -> DataFrame:
    """Add the ``distance`` to ``profile``, rounded to six decimals; null without a profile."""
    squared_distance = squared_distance_to("features", profile) if profile else "NULL"
    return pistes.selectExpr("*", f"round(sqrt({squared_distance}), 6) AS distance")


def recommend_by_cluster(
    clustered: DataFrame, not_skied_only: bool, count: int, seed: int
) -> DataFrame:
    """Sample pistes from the most visited ``cluster``, with ``pick`` and the cluster's stats."""
    candidates = _filter_candidates(
        _filter_most_visited_cluster(clustered), not_skied_only
    )
    return sample_rows_per_group(candidates, [], "id", count, seed)


def _filter_most_visited_cluster(clustered: DataFrame) -> DataFrame:
    visits = (
        clustered.filter("visits > 0")
        .groupBy("cluster")
        .agg(F.expr("sum(visits) AS visits"))
    )
    top_cluster = F.broadcast(dominant_cluster(visits, []))
    return clustered.join(top_cluster, "cluster")


def rank_all_candidates(
    clustered: DataFrame, habit_model: Model | None, seed: int
) -> DataFrame:
    """Rank every candidate of the three recommenders, so any top-N can be selected later.

    Returns ``recommender, new, id, rank``. Rows where ``new`` is true rank only unskied pistes.
    Ranks are computed in parallel over range partitions.
    """
    rankings = {
        "mean": (with_distance(clustered, pooled_profile(clustered)), "distance"),
        "habit": (with_habit_score(clustered, habit_model).filter("in_band"), "-score"),
        "cluster": (
            _filter_most_visited_cluster(clustered),
            random_order_expr("id", seed),
        ),
    }
    candidate_dfs = (
        df.selectExpr(
            f"'{name}' AS recommender", "id", "visits", f"{order_by} AS place"
        )
        for name, (df, order_by) in rankings.items()
    )
    scopes = "explode(if(visits = 0, array(false, true), array(false))) AS new"
    candidates = (
        reduce(DataFrame.union, candidate_dfs)
        .filter("place IS NOT NULL")
        .selectExpr("*", scopes)
    )
    ranked = number_rows(candidates, ["recommender", "new"], ["place", "id"], "rank")
    return ranked.selectExpr("recommender", "new", "id", "int(rank) AS rank")


def recommend_by_habit(
    pistes: DataFrame, model: Model | None, not_skied_only: bool, count: int
) -> DataFrame:
    """Return the pistes with the highest ``score`` within ``HABIT_BAND``, with their ``rank``."""
    scored = with_habit_score(_filter_candidates(pistes, not_skied_only), model)
    return top_rows(scored.filter("in_band"), [], "score DESC, id", count)


def with_habit_score(pistes: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` (rounded to six decimals, null without a model) and the ``in_band`` flag."""
    low, high = HABIT_BAND
    scored = pistes.selectExpr("*", f"round({prediction(model)}, 6) AS score")
    return scored.selectExpr("*", f"score BETWEEN {low}D AND {high}D AS in_band")


def build_habit_training_set(pistes: DataFrame) -> DataFrame:
    """Return distinct habit model training rows: five features and the 0/1 label ``skied``."""
    features = element_columns("features", HABIT_FEATURES)
    return pistes.selectExpr(*features, "int(visits > 0) AS skied").distinct()


def build_balanced_habit_training_set(
    pistes: DataFrame, per_class: int, seed: int
) -> DataFrame:
    """Run :func:`build_habit_training_set` on a sample of ``per_class`` pistes for each label."""
    return build_habit_training_set(
        sample_rows_per_group(pistes, ["visits > 0"], "id", per_class, seed)
    )


def find_similar_pairs(
    pistes: DataFrame, attributes: Sequence[str], max_rank: int
) -> DataFrame:
    """Pair each visited piste with its nearest neighbors, including both sides' ``attributes``.

    A pair counts once per visit: its rank is 1 plus ``visits`` times the number of strictly closer
    pistes, and all ties are kept. The search runs on deduplicated vectors with their counts. Only
    pairs within ``max_rank`` are expanded back to pistes, and that join is salted to spread large
    groups of duplicates across tasks.
    """
    distinct_vectors = checkpoint(
        pistes.groupBy("features").agg(
            F.expr("min(id) AS shape"),
            F.expr("count(*) AS copies"),
            F.expr("max(visits) AS most"),
        )
    )
    hits = nearest(
        distinct_vectors.filter("most > 0").selectExpr(
            "shape AS query", "features AS vector"
        ),
        distinct_vectors.selectExpr(
            "struct(shape, copies) AS item", "features AS vector"
        ),
        max_rank + 1,
        keep_ties=True,
    )
    neighbor_count = "sum(item.copies - int(item.shape = query)) OVER (PARTITION BY query ORDER BY rank"
    vector_pairs = hits.selectExpr(
        "query AS shape",
        "item.shape AS shape_other",
        "item.copies",
        "distance",
        f"coalesce({neighbor_count} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS closer",
    ).filter(f"closer < {max_rank:d}")

    members = pistes.join(
        distinct_vectors.select("features", "shape", "copies"), "features"
    )
    columns = ("shape", "id", *attributes)
    visited = members.filter("visits > 0").selectExpr("visits", *columns)
    num_tiles = f"int(ceil(copies / {_TILE_PISTES}))"
    neighbors = members.selectExpr(
        *(f"{name} AS {name}_other" for name in columns),
        f"pmod(hash(id), {num_tiles}) AS tile",
    )
    candidates = visited.join(vector_pairs, "shape").filter(
        f"visits * closer < {max_rank:d}"
    )
    candidates = candidates.selectExpr(
        "*", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    return (
        repartition_across_cores(candidates, "shape_other", "tile")
        .join(neighbors, ["shape_other", "tile"])
        .filter("id <> id_other")
        .selectExpr(
            "id",
            "id_other",
            "int(1 + visits * closer) AS rank",
            "visits",
            "distance",
            *(name + suffix for name in attributes for suffix in ("", "_other")),
        )
    )


def _filter_candidates(pistes: DataFrame, not_skied_only: bool) -> DataFrame:
    return pistes.filter("visits = 0") if not_skied_only else pistes
