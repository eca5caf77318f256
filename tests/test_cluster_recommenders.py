"""Tests for cluster recommenders, which are deterministic apart from their random sampling."""

from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pytest

from slopewise.models.registry import SLOPE_CLUSTER, ModelRegistry
from slopewise.models.trainer import ClusterTrainer
from slopewise.plans import by_cluster, maps, pistes, training
from tests.support import (
    assert_same_rows,
    grouped,
    nearest_centre,
    rows,
    run_reference_sql,
)


class ReferenceResults:
    """Expected results from running the reference SQL on a data directory."""

    def __init__(self, folder):
        self.folder = folder
        self.slopes = {
            row.pid: row for row in run_reference_sql(folder, "slope_features")
        }
        self.clusters = {
            row.pid: row.cluster for row in run_reference_sql(folder, "slope_clusters")
        }
        self.unvisited = {
            row.pid for row in run_reference_sql(folder, "unvisited_slopes")
        }
        self.regions = dict(
            row[:2] for row in run_reference_sql(folder, "persona_usual_region")
        )
        self.dominant = dict(
            row[:2] for row in run_reference_sql(folder, "dominant_cluster")
        )
        self.visits = grouped(
            run_reference_sql(folder, "distinct_visits"), "persona_guid"
        )

    def regional(self, guid, cluster, clusters=None):
        """Return the IDs of the cluster's slopes in the persona's usual region."""
        return {
            pid
            for pid, slope_cluster in (clusters or self.clusters).items()
            if slope_cluster == cluster
            and self.slopes[pid].region_id == self.regions.get(guid, 0)
        }


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def facts(request):
    return ReferenceResults(request.getfixturevalue(request.param))


def assert_drawn_from(sample, candidates):
    assert len(sample) == len(set(sample) & candidates) == min(3, len(candidates))


def test_recommendations_are_sampled_from_dominant_cluster(spark, facts):
    result = (
        by_cluster.recommend_dominant_cluster(spark, facts.folder)
        .orderBy("pick")
        .collect()
    )
    by_persona = grouped(result, "persona_guid")
    for guid, cluster in facts.dominant.items():
        candidates = facts.regional(guid, cluster) & facts.unvisited
        recommendations = by_persona.pop(guid, [])
        assert_drawn_from([row.pid for row in recommendations], candidates)
        for pick_no, row in enumerate(recommendations, 1):
            assert row[1:] == (
                pick_no,
                row.pid,
                cluster,
                facts.regions[guid],
                len(candidates),
            )
    assert result and not by_persona


def test_weighted_recommendations_use_cluster_from_reported_draw(spark, facts):
    draw_rows = (
        by_cluster.weighted_cluster_draw(spark, facts.folder)
        .orderBy("row_no")
        .collect()
    )
    affinity = run_reference_sql(facts.folder, "cluster_affinity")
    assert_same_rows(
        [row[:3] for row in draw_rows], [(*row[:2], row.weight) for row in affinity]
    )
    draws_by_persona = grouped(draw_rows, "persona_guid")

    result = by_cluster.recommend_weighted_cluster(spark, facts.folder).collect()

    assert sorted(row.persona_guid for row in result) == sorted(facts.visits)
    for guid, visits, region, cluster, pids in result:
        draws = draws_by_persona[guid]
        scores = [row.weight * row.draw for row in draws]
        assert [row.row_no for row in draws] == list(range(1, len(draws) + 1))
        assert all(row.total == len(draws) and 0 < row.draw < 1 for row in draws)
        expected_cumulative = [total / sum(scores) for total in accumulate(scores)]
        assert [row.cumulative for row in draws] == pytest.approx(expected_cumulative)
        assert [row.cluster for row in draws if row.chosen] == [cluster]
        assert draws[np.argmax(scores)].chosen
        assert visits == sum(row.visits for row in facts.visits[guid])
        assert region == facts.regions.get(guid)
        assert pids == sorted(pids)
        assert_drawn_from(pids, facts.regional(guid, cluster))


def test_suggested_vs_skied_matches_reference(spark, facts):
    result = by_cluster.suggested_vs_skied(spark, facts.folder).orderBy("pid").collect()
    assert all(
        row[4:] == (facts.clusters[row.pid], *facts.slopes[row.pid][1:-1])
        for row in result
    )
    by_persona = grouped(result, "persona_guid")
    assert by_persona.keys() == facts.visits.keys()
    for guid, persona_rows in by_persona.items():
        by_kind = grouped(persona_rows, "kind")
        for kind_rows in by_kind.values():
            assert [row.row_no for row in kind_rows] == list(
                range(1, len(kind_rows) + 1)
            )
        assert [row.pid for row in by_kind["skied"]] == sorted(
            row.pid for row in facts.visits[guid]
        )
        suggested = [row.pid for row in by_kind.get("suggested", [])]
        assert_drawn_from(suggested, facts.regional(guid, facts.dominant[guid]))


def test_recommendations_match_trained_centroids_and_rerun_reuses_model(
    spark, facts, outputs
):
    result = by_cluster.train_and_recommend_by_cluster(
        spark, facts.folder, outputs.path
    ).collect()

    centroids = ModelRegistry(spark, outputs.path).load(SLOPE_CLUSTER).vectors
    clusters = {
        pid: nearest_centre(row.features, centroids)
        for pid, row in facts.slopes.items()
    }
    assert sorted(row.persona_guid for row in result) == sorted(facts.visits)
    for row in result:
        assert row.centres == centroids
        assert row.cluster in {
            clusters[visit.pid] for visit in facts.visits[row.persona_guid]
        }
        assert_drawn_from(
            row.pids, {p for p in facts.unvisited if clusters[p] == row.cluster}
        )
    with patch.object(
        ClusterTrainer, "train", side_effect=AssertionError("trained again")
    ):
        rerun_df = by_cluster.train_and_recommend_by_cluster(
            spark, facts.folder, outputs.path
        )
    assert rows(rerun_df) == rows(result)


def test_cluster_map_defaults_to_most_active_persona(spark, facts, outputs):
    guid = min(
        facts.visits, key=lambda g: (-sum(row.visits for row in facts.visits[g]), g)
    )

    result = maps.cluster_map(spark, facts.folder, outputs.path).collect()

    centroids = ModelRegistry(spark, outputs.path).load(SLOPE_CLUSTER).vectors
    clusters = {
        pid: nearest_centre(row.features, centroids)
        for pid, row in facts.slopes.items()
    }
    assert {row.pid: row.cluster for row in result} == clusters
    assert_same_rows(
        [row[:3] for row in result], training.slope_pca(spark, facts.folder)
    )
    skied = {row.pid for row in result if row.is_skied}
    assert skied == {row.pid for row in facts.visits[guid]}
    recommended = {row.pid for row in result if row.is_recommended}
    pools = [facts.regional(guid, clusters[pid], clusters) for pid in skied]
    assert any(
        recommended <= pool and len(recommended) == min(3, len(pool)) for pool in pools
    )


def test_persona_argument_is_safe_from_sql_injection(spark, awkward_dir):
    result = maps.cluster_map(spark, awkward_dir, persona="x' OR '1'='1").collect()
    assert result and not any(row.is_skied or row.is_recommended for row in result)


def test_pooled_recommendations_are_sampled_from_most_visited_cluster(spark, data_dir):
    result = pistes.recommend_pooled_cluster(spark, data_dir).orderBy("pick").collect()

    complete = run_reference_sql(data_dir, "complete_pistes")
    clusters = {
        row.id: nearest_centre(row.features, result[0].centres) for row in complete
    }
    visits = Counter()
    for row in complete:
        visits[clusters[row.id]] += row.visits
    top_cluster = min(visits, key=lambda cluster: (-visits[cluster], cluster))
    assert [row.pick for row in result] == [1, 2, 3]
    assert {row[3:6] for row in result} == {
        (top_cluster, visits[top_cluster], visits.total())
    }
    unvisited = {
        row.id for row in complete if not row.visits and clusters[row.id] == top_cluster
    }
    assert_drawn_from([row.id for row in result], unvisited)
