"""Connected groups of linked items, without gathering a group anywhere."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from h2olake.session import ensure_checkpoint_dir

# Rounds in which every bucket is compared with one member only.
PIVOT_ROUNDS = 2


def link_to_smaller(links: DataFrame) -> DataFrame:
    """One round of star contraction over links (node > parent).

    First every neighbour above a node moves to the node's smallest neighbour,
    then every node and its parents move to the smallest parent. Both steps keep
    groups connected and make the paths inside them shorter.
    """
    both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low"))
    stars = (
        both.join(lowest, "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent"))
        .distinct()
    )
    lowest = stars.groupBy("node").agg(F.min("parent").alias("low"))
    moved = stars.join(lowest, "node").where(F.col("parent") != F.col("low")).select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return moved.union(lowest.select("node", F.col("low").alias("parent"))).distinct()


def is_settled(links: DataFrame) -> bool:
    """Whether every node has one parent that has no parent itself."""
    roles = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest member of the group of every linked node: ``node``, ``parent``.

    ``links`` has two columns of one orderable type that name linked items in
    any order. The smallest member of a group has no row of its own. Each round
    is checkpointed in the session's shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct().checkpoint()
    while not is_settled(links):
        links = link_to_smaller(links).checkpoint()
    return links


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows (item, bucket) of buckets that hold several items, with the number of an item's rows (``spread``)."""
    several = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = buckets.join(several, "bucket").select("item", "bucket").checkpoint()
    spread = shared.groupBy("item").agg(F.count("*").alias("spread"))
    return shared.join(spread, "item").checkpoint()


def groups_in_buckets(
    buckets: DataFrame,
    linked: Callable[[DataFrame], DataFrame],
    candidates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Groups of items linked with one another, as ``connected_groups`` gives them.

    ``buckets``, as ``shared_buckets`` gives them, names the items worth comparing,
    ``linked`` keeps the linked ones of the pairs (a, b). All members of a bucket are
    first compared with one of them: the one in most buckets, which of several near
    copies is the text they were made from, and then any other. Pairs that are still in different groups after
    these rounds are then compared one by one, so no link between groups is
    missed, while a large group costs a few comparisons for each member.

    Where the items left over tell more about which pairs can be linked than their
    buckets do, ``candidates`` names the pairs for the last comparisons instead. It
    gets the items left with their group so far (``item``, ``of``) and returns pairs
    (a, b), at least all linked ones between groups.
    """
    links: list[DataFrame] = []
    members = buckets.select("item", "bucket", "spread", F.col("item").alias("of"))
    for turn in range(PIVOT_ROUNDS + 1):
        last = turn == PIVOT_ROUNDS
        if last and candidates:
            pairs = candidates(members.select("item", "of").distinct())
        else:
            others = members
            if not last:
                rank = -F.col("spread") if turn == 0 else F.xxhash64("item", F.lit(turn))
                order = F.struct(rank.alias("by"), F.xxhash64("item").alias("tie"), "item", "of")
                others = members.groupBy("bucket").agg(F.min(order).alias("pivot")).select("bucket", "pivot.item", "pivot.of")
            others = others.select("bucket", F.col("item").alias("other"), F.col("of").alias("other_of"))
            once = F.col("item") < F.col("other") if last else F.lit(True)
            pairs = (
                members.join(others, "bucket")
                .where((F.col("of") != F.col("other_of")) & once)
                .select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"))
                .distinct()
            )
        links.append(linked(pairs).checkpoint())
        groups = connected_groups(reduce(DataFrame.union, links))
        if not last:
            members = buckets.join(groups.select(F.col("node").alias("item"), "parent"), "item", "left")
            members = members.select("item", "bucket", "spread", F.coalesce("parent", "item").alias("of"))
            mixed = members.groupBy("bucket").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low != high")
            members = members.join(mixed.select("bucket"), "bucket", "left_semi")
    return groups
