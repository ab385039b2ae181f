"""Exact top-k matches per item by number of shared groups, even when group sizes are heavily skewed.

Counting shared groups with a self-join is quadratic in the group size, so a single hub (a very
large group, such as a prolific reviewer or a highly connected user) makes it infeasible. Instead,
each item defers its largest hubs, and two items are never joined on a hub that both have deferred:

* Pairs that also share another group are found through that group, and their common deferred hubs
  are added to their count.
* Pairs with no other shared group overlap on exactly some subset of their deferred hubs. All items
  with that subset overlap at least that much, so only its first few items in tie-break order, its
  leaders, can be top matches on that subset alone. Among the leaders of all its subsets of a given
  size, an item is again paired with only the first few.

Deferring a hub doubles an item's subsets but avoids pairing it with every member of that hub, so
hubs are deferred while they have more items than there are subsets. The work per item is therefore
bounded by its number of hubs, regardless of their size. When many items have identical hubs, as
with a ring of coordinated accounts, they defer many more, and the relevant subsets are computed once
for all of them. Within any remaining hub, each item is still paired with every other. That join is
salted into buckets of ``HUB_SIZE_THRESHOLD`` items to distribute it across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    getbit,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from dinemart.operators.joins import (
    symmetrize_pairs,
    explode_salts,
    lookup_join,
    hash_salt,
    union_all,
)
from dinemart.operators.ranking import top_per_group
from dinemart.sources.scratch import materialize, materialize_with_count

MIN_SHARED_GROUPS = 2
HUB_SIZE_THRESHOLD = 256
MOST_HUBS_SET_ASIDE = 16
DEFERRED_HUBS_WHEN_SKEWED = 256
EXTRA_CANDIDATES = 8


def find_top_overlaps(
    members: DataFrame,
    top_k: int,
    *,
    jaccard: bool,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE_THRESHOLD
) -> DataFrame:
    """Return the ``top_k`` matches for each item among those that share at least two groups with it.

    Args:
        members: Distinct ``(item, group)`` rows. They are read several times, so materialize them first.
        top_k: Maximum number of matches per item.
        jaccard: Rank by Jaccard similarity instead of the number of shared groups.
        excluded: Distinct ``(item, other)`` pairs to exclude, listed in both directions.
        hub_size: Groups with more items than this are treated as hubs. Affects performance only.

    Returns:
        ``item``, ``other``, ``position``, ``shared`` and ``score``. Ties are broken by ascending ``other``.
    """
    sizes = members.groupBy("item").agg(count("*").alias("size"))
    hubs = members.groupBy("group").count().filter(col("count") > hub_size)
    hubs, hub_count = materialize_with_count(
        hubs.withColumn("hub", monotonically_increasing_id())
    )
    if hub_count:
        deferred = _select_deferred_hubs(members, hubs, hub_size)
        deferred = materialize(deferred.join(sizes, "item") if jaccard else deferred)
        order_by = ["size", "item"] if jaccard else ["item"]
        cooccurrences = union_all(
            [
                _find_non_deferred_cooccurrences(members, hubs, deferred, hub_size),
                _generate_hub_candidate_pairs(deferred, top_k, order_by, excluded),
            ]
        )
        pairs = cooccurrences.groupBy("item", "other").agg(
            (F.sum("met") + F.max("hubs_in_common")).alias("shared")
        )
    else:
        cooccurrences = (
            members.hint("merge")
            .join(members.withColumnRenamed("item", "other"), "group")
            .filter("item < other")
        )
        pairs = cooccurrences.groupBy("item", "other").agg(count("*").alias("shared"))

    pairs = _exclude_pairs(pairs.filter(col("shared") >= MIN_SHARED_GROUPS), excluded)
    score = col("shared")
    if jaccard:
        pairs = lookup_join(
            lookup_join(pairs, sizes, "item"),
            sizes.toDF("other", "other_size"),
            "other",
        )
        score = score / (col("size") + col("other_size") - score)
    scored = symmetrize_pairs(
        pairs.select("item", "other", "shared", score.alias("score")), "item", "other"
    )
    return top_per_group(scored, ["item"], [desc("score"), "other"], top_k)


def _select_deferred_hubs(
    members: DataFrame, hubs: DataFrame, hub_size: int
) -> DataFrame:
    """Select each item's largest hubs to defer, as the sorted array ``aside``. Items without hubs are omitted."""
    by_size = [desc("count"), "group"]
    largest_hubs = top_per_group(
        lookup_join(members, hubs, "group"),
        ["item"],
        by_size,
        DEFERRED_HUBS_WHEN_SKEWED,
    )
    should_defer = col("position") <= least(log2("count"), lit(MOST_HUBS_SET_ASIDE))
    base_hubs = sort_array(collect_list(when(should_defer, col("hub"))))
    extended_hubs = sort_array(collect_list("hub"))
    hub_sets = materialize(
        largest_hubs.groupBy("item").agg(
            base_hubs.alias("few"), extended_hubs.alias("many")
        )
    )

    resolved = hub_sets.filter("few = many")
    unresolved = hub_sets.filter("few <> many")
    unresolved = lookup_join(unresolved, unresolved.groupBy("many").count(), "many")
    deferred_hubs = when(col("count") > hub_size, col("many")).otherwise(col("few"))
    return union_all([resolved, unresolved]).select(
        "item", deferred_hubs.alias("aside")
    )


def _find_non_deferred_cooccurrences(
    members: DataFrame, hubs: DataFrame, deferred: DataFrame, hub_size: int
) -> DataFrame:
    """Return one row per item pair and shared group, skipping groups that both items have deferred."""
    flagged = lookup_join(
        lookup_join(members, hubs, "group", "left"), deferred, "item", "left"
    ).select(
        "item",
        "group",
        "aside",
        coalesce(ceil(col("count") / hub_size), lit(1)).alias("slices"),
        coalesce(array_contains("aside", col("hub")), lit(False)).alias("resting"),
    )
    flagged = materialize(flagged)
    left = flagged.filter("NOT resting").select(
        "item", "aside", "group", explode_salts("slices").alias("slice")
    )
    right = flagged.select(
        col("item").alias("other"),
        col("aside").alias("other_aside"),
        "resting",
        "group",
        hash_salt("item", "slices").alias("slice"),
    )
    return _as_meetings(
        left.hint("merge")
        .join(right, ["group", "slice"])
        .filter("resting OR item < other"),
        met=1,
    )


def _generate_hub_candidate_pairs(
    deferred: DataFrame, top_k: int, order_by: list[str], excluded: DataFrame | None
) -> DataFrame:
    """Pair each item with the top-ranked leaders of its deferred hub subsets, for each subset size."""
    limit = top_k + 1 + (0 if excluded is None else EXTRA_CANDIDATES)
    top_items = materialize(
        top_per_group(deferred, ["aside"], order_by, limit).drop("position")
    )
    subsets = _subsets(top_items.select("aside").distinct().repartition("aside"))
    leaders = top_per_group(
        subsets.join(top_items, "aside").drop("aside"), ["subset"], order_by, limit
    )
    leaders = leaders.groupBy("subset").agg(
        collect_list(struct(*order_by)).alias("leaders")
    )

    top_leaders = F.slice(
        array_distinct(sort_array(flatten(collect_list("leaders")))["item"]), 1, limit
    )
    candidates = (
        lookup_join(subsets, leaders.filter(size("leaders") > 1), "subset")
        .groupBy("aside", size("subset").alias("common"))
        .agg(top_leaders.alias("others"))
        .select("aside", "common", explode("others").alias("other"))
    )
    candidates = lookup_join(
        candidates,
        top_items.selectExpr("item AS other", "aside AS other_aside"),
        "other",
    )
    pairs = lookup_join(deferred.select("item", "aside"), candidates, "aside")

    if excluded is not None:
        # Rare fallback: if too many of an item's candidates are excluded, pair it with all items sharing a deferred hub.
        pairs = materialize(pairs)
        excluded_counts = (
            lookup_join(pairs, excluded, ["item", "other"], "semi")
            .groupBy("item", "aside", "common")
            .count()
        )
        fallback_items = (
            excluded_counts.filter(col("count") > EXTRA_CANDIDATES)
            .select("item", "aside")
            .distinct()
        )
        hub_members = deferred.selectExpr(
            "item AS other", "aside AS other_aside", "explode(aside) AS hub"
        )
        pairs = union_all(
            [
                pairs,
                lookup_join(
                    hub_members,
                    fallback_items.withColumn("hub", explode("aside")),
                    "hub",
                ),
            ]
        )
    return _as_meetings(pairs.filter("item <> other"), met=0)


def _subsets(hub_sets: DataFrame) -> DataFrame:
    """Expand each distinct deferred hub set (``aside``) into every ``subset`` it could share with another.

    Small sets enumerate all their subsets. Large sets, which come from many items having identical
    hubs, are intersected with the other sets instead.
    """
    is_small = size("aside") <= MOST_HUBS_SET_ASIDE
    enumerated = (
        hub_sets.filter(is_small)
        .withColumn(
            "mask", explode(sequence(lit(1), expr("shiftleft(1, size(aside)) - 1")))
        )
        .select(
            "aside",
            F.filter("aside", lambda _, index: getbit("mask", index) == 1).alias(
                "subset"
            ),
        )
    )
    other_sets = hub_sets.select(
        col("aside").alias("other_aside"), explode("aside").alias("hub")
    )
    large_sets = hub_sets.filter(~is_small).withColumn("hub", explode("aside"))
    common_hubs = array_intersect("aside", "other_aside").alias("subset")
    intersected = (
        lookup_join(other_sets, large_sets, "hub")
        .select("aside", common_hubs)
        .distinct()
    )
    return enumerated.unionByName(intersected).filter(
        size("subset") >= MIN_SHARED_GROUPS
    )


def _as_meetings(pairs: DataFrame, met: int) -> DataFrame:
    return pairs.select(
        least("item", "other").alias("item"),
        greatest("item", "other").alias("other"),
        lit(met).alias("met"),
        _intersection_size("aside", "other_aside").alias("hubs_in_common"),
    )


def _intersection_size(first: str, second: str) -> Column:
    return coalesce(array_size(array_intersect(first, second)), lit(0))


def _exclude_pairs(pairs: DataFrame, excluded: DataFrame | None) -> DataFrame:
    return (
        pairs if excluded is None else pairs.join(excluded, ["item", "other"], "anti")
    )
