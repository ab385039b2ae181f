"""Exact geospatial neighbour counts within a radius, designed to scale to dense areas.

Points are converted to 3D Cartesian coordinates, where the poles and the antimeridian need no special
handling and chord length increases with great-circle distance. Co-located points form one weighted site.
Space is partitioned into cubes as wide as the search radius, and dense boxes are subdivided until none
holds more than ``LEAF_SIZE`` sites. Box pairs are then traversed top-down, as in the dual-tree method
of Gray and Moore (2000): boxes entirely out of range are pruned, boxes entirely in range are counted
in bulk, and only the leaf boxes on the boundary are compared site by site.
"""

import math
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from dinemart.functions import evaluate_once
from dinemart.operators.joins import lookup_join, union_all
from dinemart.sources.scratch import materialize, materialize_with_metric

EARTH_RADIUS_METRES = 6_371_000.0
LEAF_SIZE = 64
MAX_SPLITS = 4

_AXES = ("x", "y", "z")


def _sum_of_squares(template: str) -> Column:
    """Evaluate an SQL template for each axis and return the sum of the squared results."""
    components = (expr(template.format(axis=axis)) for axis in _AXES)
    return reduce(add, (component * component for component in components))


def count_neighbours_within(
    points: DataFrame, key: str, radius_metres: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Count the other points within a radius of each point, and compute the distance to the nearest one.

    Args:
        points: One row per ``key`` with a valid ``latitude`` and ``longitude``.
        key: The column that identifies a point.
        radius_metres: The great-circle search radius.
        leaf_size: Maximum number of sites in a leaf box. Affects performance only.

    Returns:
        ``key``, ``neighbours`` and ``nearest_metres``, which is null if there are no neighbours.
    """
    chord = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    coordinates = materialize(points.select(key, *_cartesian_coordinates()))
    sites = coordinates.groupBy(*_AXES).agg(count("*").alias("weight"))
    levels, leaves = _build_boxes(sites, chord, leaf_size)
    bulk_counts, leaf_pairs = _traverse_box_pairs(levels, chord)

    site_stats = _compare_sites(leaf_pairs, leaves, chord)
    # Propagate each box's bulk count to all of its leaves.
    ancestors = leaves.select(
        col("box").alias("leaf"), explode(_box_id_prefixes("box")).alias("box")
    )
    leaf_bulk_counts = (
        lookup_join(ancestors, bulk_counts, "box")
        .groupBy("leaf")
        .sum("bulk")
        .toDF("box", "bulk")
    )
    per_site = lookup_join(site_stats, leaf_bulk_counts, "box", "left").fillna(
        0, ["bulk"]
    )

    nearest_metres = (
        2 * EARTH_RADIUS_METRES * asin(sqrt("nearest") / (2 * EARTH_RADIUS_METRES))
    )
    return lookup_join(coordinates, per_site, _AXES).select(
        key,
        (col("in_range") + col("bulk") - 1).alias("neighbours"),
        nearest_metres.alias("nearest_metres"),
    )


def _cartesian_coordinates() -> list[Column]:
    latitude = radians("latitude")
    longitude = radians(when(col("longitude") == -180, 180).otherwise(col("longitude")))
    cos_latitude = when(F.abs("latitude") == 90, 0).otherwise(cos(latitude))
    unit_vector = (
        cos_latitude * cos(longitude),
        cos_latitude * sin(longitude),
        sin(latitude),
    )
    return [
        (EARTH_RADIUS_METRES * component).alias(axis)
        for axis, component in zip(_AXES, unit_vector)
    ]


def _box_id_prefixes(box_column: str) -> Column:
    """Return the ids of a box and all its ancestors. Each id extends its parent's with one index per axis."""
    lengths = sequence(lit(len(_AXES)), size(box_column), lit(len(_AXES)))
    return transform(lengths, lambda length: F.slice(box_column, 1, length))


def _build_boxes(
    sites: DataFrame, chord: float, leaf_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build the bounding boxes for each tree level, and the leaves with their size-limited ``sites`` arrays.

    A box's ``reach`` is an upper bound on the squared distance from each of its sites to its nearest
    neighbour, if any. It is the squared diagonal of the box, or of its parent for a single-point box.
    """
    cube_id = array(*(floor(col(axis) / chord) for axis in _AXES))
    sites = sites.withColumns({"box": cube_id, "outer_reach": lit(chord**2)})
    diagonal_sq = _sum_of_squares("max({axis}) - min({axis})")
    aggregates = [
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        F.sum("weight").alias("points"),
        least(ceil(sqrt(count("*") / leaf_size)), lit(MAX_SPLITS)).alias("cuts"),
        when(F.sum("weight") > 1, diagonal_sq)
        .otherwise(F.max("outer_reach"))
        .alias("reach"),
    ]
    max_extent = expr("greatest(high_x - low_x, high_y - low_y, high_z - low_z)")
    child_index = array(
        *(
            least(
                floor(expr(f"({axis} - low_{axis}) * cuts") / max_extent),
                col("cuts") - 1,
            )
            for axis in _AXES
        )
    )

    levels, leaf_sites = [], []
    while True:
        boxes, oversized_count = materialize_with_metric(
            sites.groupBy("box").agg(*aggregates), count_if(col("cuts") > 1)
        )
        levels.append(boxes)
        if not oversized_count:
            break
        sites_with_boxes = materialize(lookup_join(sites, boxes, "box"))
        leaf_sites.append(sites_with_boxes.filter("cuts = 1").select(sites.columns))
        child_columns = {"box": concat("box", child_index), "outer_reach": col("reach")}
        sites = (
            sites_with_boxes.filter("cuts > 1")
            .withColumns(child_columns)
            .select(sites.columns)
        )
    leaves = (
        union_all([*leaf_sites, sites])
        .groupBy("box")
        .agg(collect_list(struct(*_AXES, "weight")).alias("sites"))
    )
    return levels, leaves


def _traverse_box_pairs(
    levels: list[DataFrame], chord: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ``bulk`` point count per box, and the leaf pairs that still need a site-by-site comparison."""
    min_dist_sq = _sum_of_squares(
        "greatest(own.low_{axis} - near.high_{axis}, near.low_{axis} - own.high_{axis}, 0)"
    )
    max_dist_sq = _sum_of_squares(
        "greatest(own.high_{axis} - near.low_{axis}, near.high_{axis} - own.low_{axis})"
    )
    classification = (
        when(min_dist_sq > chord**2, "apart")
        .when((max_dist_sq <= chord**2) & (min_dist_sq > col("own.reach")), "bulk")
        .when(expr("own.cuts = 1 AND near.cuts = 1"), "compare")
        .otherwise("open")
    )

    classified_pairs = []
    for boxes in levels:
        pairs = (
            _expand_undecided_pairs(classified_pairs[-1], boxes)
            if classified_pairs
            else _pair_adjacent_cubes(boxes)
        )
        pairs = pairs.select(
            "own", "near", evaluate_once(classification).alias("verdict")
        )
        classified_pairs.append(materialize(pairs.filter("verdict <> 'apart'")))
    pairs = union_all(classified_pairs)
    bulk_counts = (
        pairs.filter("verdict = 'bulk'")
        .groupBy("own.box")
        .agg(F.sum("near.points").alias("bulk"))
    )
    return bulk_counts, pairs.filter("verdict = 'compare'").select(
        "own.box", col("near.box").alias("near_box")
    )


def _pair_adjacent_cubes(cubes: DataFrame) -> DataFrame:
    """Pair each cube with itself and its 26 adjacent cubes."""
    adjacent_ids = ", ".join(
        f"array(box[0] + {x}, box[1] + {y}, box[2] + {z})"
        for x, y, z in product((-1, 0, 1), repeat=3)
    )
    probes = cubes.select(
        struct("*").alias("own"), explode(expr(f"array({adjacent_ids})")).alias("cube")
    )
    return lookup_join(
        probes,
        cubes.select(struct("*").alias("near"), col("box").alias("cube")),
        "cube",
    )


def _expand_undecided_pairs(
    classified_pairs: DataFrame, children: DataFrame
) -> DataFrame:
    """Replace each box in the undecided pairs with its children. Leaves are kept as they are."""
    parent_id = F.slice("box", 1, size("box") - len(_AXES))
    children = children.select(parent_id.alias("parent"), struct("*").alias("child"))
    pairs = classified_pairs.filter("verdict = 'open'")
    for side in ("near", "own"):
        pairs = lookup_join(
            pairs.withColumn("parent", col(f"{side}.box")), children, "parent", "left"
        )
        pairs = pairs.withColumn(side, coalesce("child", side)).select("own", "near")
    return pairs


def _compare_sites(leaf_pairs: DataFrame, leaves: DataFrame, chord: float) -> DataFrame:
    """Per site, count points ``in_range`` (its own included) and get the squared ``nearest`` neighbour distance."""
    blocks = lookup_join(leaf_pairs, leaves.toDF("near_box", "near_sites"), "near_box")
    # Blocks are cheap to shuffle but expensive to compare, so balance partitions by row count rather than data size.
    blocks = lookup_join(blocks, leaves, "box").repartition(
        leaves.sparkSession.sparkContext.defaultParallelism
    )
    pairs_in_range = (
        blocks.select("box", "near_sites", explode("sites").alias("site"))
        .select("box", "site", explode("near_sites").alias("other"))
        .withColumn("distance", _sum_of_squares("site.{axis} - other.{axis}"))
        .filter(col("distance") <= chord**2)
    )
    neighbour_dist_sq = when(expr("distance > 0 OR other.weight > 1"), col("distance"))
    return pairs_in_range.groupBy("box", *(f"site.{axis}" for axis in _AXES)).agg(
        F.sum("other.weight").alias("in_range"),
        F.min(neighbour_dist_sq).alias("nearest"),
    )
