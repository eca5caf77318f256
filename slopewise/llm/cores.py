"""Extract the core of a dense region: a majority of its sets that need no pairwise comparison.

By the triangle inequality, sets within about half the join distance of a common centre all match
each other, so their link counts follow from the core size. Sets that shared an earlier region have
already been handled there. In both cases only the non-core sets still need to be joined, with each
other and with the core, so the row count is linear in the size of a near-duplicate group.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.frames import Scratch

# Sentinel for sets near the centre. Earlier region ids are never negative, so it cannot collide.
_CENTRAL = -1


class PeelResult(NamedTuple):
    """The ``members`` of the remaining regions, and the ``node, root, links`` rows within cores."""

    members: DataFrame
    links: DataFrame


def peel_cores(members: DataFrame, threshold: Fraction, scratch: Scratch) -> PeelResult:
    """Split each self-join region that has a core into a non-core self-join and a two-sided join.

    The two-sided region, suffixed ``/rim``, joins the non-core sets to the core. ``members`` has
    the schema used in ``regions``, with the number of sets in the region as ``n_sets``.
    """
    core_key = f"if(size(met_in) > 0, met_in[0], if({_is_central(threshold)}, {_CENTRAL}, NULL))"
    with_centre = members.join(scratch.keep(_centres(members)), "region")
    members = scratch.keep(
        with_centre.selectExpr("* EXCEPT (centre)", f"{core_key} AS circle")
    )
    cores = scratch.keep(
        members.groupBy("region", "n_sets", F.col("circle").alias("core"))
        .agg(
            *map(
                F.expr,
                ("count(*) AS size", "sum(copies) AS total", "min(node) AS root"),
            )
        )
        .filter("core IS NOT NULL AND 2 * size > n_sets")
        .drop("n_sets")
    )
    with_core = members.join(cores, "region", "left")
    join_sides = "if(core IS NULL, array(0), if(circle = core, array(2), array(0, 1)))"
    remaining = with_core.withColumn("side", F.explode(F.expr(join_sides)))
    central_members = with_core.filter(f"circle = core AND core = {_CENTRAL}")
    return PeelResult(
        remaining.withColumn(
            "region", F.expr("if(side = 0, region, region || '/rim')")
        ),
        central_members.selectExpr("node", "root", "total - copies AS links"),
    )


def _centres(members: DataFrame) -> DataFrame:
    """Estimate each region's centre by majority vote over three sampled shingle sets.

    Requiring two of three votes filters out the edits specific to any one sample.
    """
    samples = (
        F.min_by("shingles", F.xxhash64("region", "node", F.lit(name))).alias(name)
        for name in "abc"
    )
    majority = (
        "array_union(array_intersect(a, b), array_intersect(c, array_union(a, b)))"
    )
    return (
        members.groupBy("region")
        .agg(*samples)
        .selectExpr("region", f"{majority} AS centre")
    )


def _is_central(threshold: Fraction) -> str:
    """Check whether a set differs from the centre by at most ``(1 - t) / (1 + t)`` times its size.

    Two sets match if and only if their symmetric difference is at most that fraction of their
    combined sizes.
    """
    max_ratio = (1 - threshold) / (1 + threshold)
    diff_size = (
        "n_shingles + size(centre) - 2L * size(array_intersect(shingles, centre))"
    )
    return f"{max_ratio.denominator}L * ({diff_size}) <= {max_ratio.numerator}L * n_shingles"
