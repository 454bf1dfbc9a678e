"""Sets of members per group: which contain another, and which are most alike."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def groups_containing_another(df: DataFrame, group: str, member: str) -> DataFrame:
    """Groups whose member set contains the whole member set of some other group.

    Two groups with equal sets both qualify. The test avoids comparing all pairs:

    1. each group's set becomes a sorted array; groups sharing one array qualify at
       once (one grouping by the array);
    2. for the remaining distinct sets, a set B can only be contained in sets holding
       B's rarest member (the member in the fewest sets), so candidates are found by
       one equi-join from that member to an inverted index, and each candidate is
       checked exactly with ``array_except``.
    """
    pairs = df.select(group, member).where(F.col(member).isNotNull()).distinct()
    sets = pairs.groupBy(group).agg(F.array_sort(F.collect_list(member)).alias("__set"))

    by_set = sets.groupBy("__set").agg(F.count(F.lit(1)).alias("__groups"))
    equal_sets = by_set.where(F.col("__groups") >= 2).select("__set")

    distinct_sets = by_set.select("__set", F.size("__set").alias("__size"),
                                  F.xxhash64("__set").alias("__sid"))
    members = distinct_sets.select("__sid", "__set", "__size", F.explode("__set").alias("__m"))
    freq = members.groupBy("__m").agg(F.count(F.lit(1)).alias("__freq"))
    rarest = (members.join(freq, "__m")
              .groupBy("__sid", "__set", "__size")
              .agg(F.min_by("__m", F.struct("__freq", "__m")).alias("__m")))
    index = members.select(F.col("__m"), F.col("__sid").alias("__sid_a"), F.col("__set").alias("__set_a"),
                           F.col("__size").alias("__size_a"))
    contained_in = (rarest.join(index, "__m")
                    .where((F.col("__size_a") > F.col("__size")) & (F.col("__sid_a") != F.col("__sid")))
                    .where(F.size(F.array_except("__set", "__set_a")) == 0)
                    .select(F.col("__set_a").alias("__set")).distinct())

    qualifying = equal_sets.unionByName(contained_in).distinct()
    return sets.join(qualifying, "__set", "left_semi").select(group)


def most_similar_groups(df: DataFrame, group: str, member: str, k: int = 5, busy: int = 1000,
                        most_busy: int = 8, meetings: int = 1 << 20) -> DataFrame:
    """The ``k`` other groups that share most members with each group, by the Jaccard index:
    ``(group, other, shared, similarity, rank)``. Groups without a common member never meet.

    Groups meet through the members they share, so the work grows with the square of the
    groups a member is in. The ``most_busy`` busiest members, if in more than ``busy`` groups,
    are kept out of that: each is one bit of a group's mask, and the bits that two masks share
    are added to the members counted otherwise. Groups that share nothing but such members are
    the more similar, the smaller they are, so for each mask and number of shared bits only
    the ``k + 1`` smallest groups can be among the best.

    The meetings are counted before they are made and dealt over as many tasks as keep about ``meetings``
    in each, so a task's memory does not grow with the table. Two groups meet once for each member they
    share, and what they share then counts for both.

    Rows with a null group or member are left out. Of equally similar groups, any may come first.
    """
    pairs = df.select(F.col(group).alias("a"), F.col(member).alias("m")).where("a IS NOT NULL AND m IS NOT NULL").distinct()
    pairs = pairs.checkpoint()
    in_groups = pairs.groupBy("m").agg(F.count("*").alias("n")).where(F.col("n") > busy)
    top = [row.m for row in in_groups.orderBy(F.desc("n"), "m").limit(most_busy).collect()]
    bit = F.coalesce(*[F.when(F.col("m") == m, F.lit(1 << i)) for i, m in enumerate(top)], F.lit(0))
    groups = pairs.groupBy("a").agg(F.count("*").alias("size"), F.bit_or(bit).alias("mask"))

    usual = pairs.where(~F.col("m").isin(top)) if top else pairs
    total = usual.groupBy("m").agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / meetings))
    one = usual.join(groups, "a").repartition(tasks, "m")
    either_way = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    found = (_meetings(one, tasks).groupBy("a", "b", "part", "sizes", "busy_shared").agg(F.count("*").alias("n"))
             .select(either_way.alias("pair"), "sizes", (F.col("n") + F.col("busy_shared")).alias("shared"))
             .select("pair.*", "sizes", "shared"))
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    best = lambda rows: (rows.withColumn("similarity", similarity)
                         .withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b")))
                         .where(F.col("rank") <= k))
    if top:
        # of a pair found both ways, the row that also counts the usual members has the larger number
        through = best(found).select(*found.columns).unionByName(_through_busy_members(groups, k))
        found = through.groupBy("a", "b", "sizes").agg(F.max("shared").alias("shared"))
    return best(found).select(F.col("a").alias(group), F.col("b").alias("other"), "shared", "similarity", "rank")


def _meetings(one: DataFrame, tasks: int) -> DataFrame:
    """A row for each member that two groups share, the lesser group as ``a``, dealt over ``tasks`` partitions or a few more.

    Groups fall into blocks, and each two blocks have one partition. So all meetings of two groups are in one
    place, and those of a group that many others meet are in as many places as there are blocks.
    """
    blocks = math.ceil((math.sqrt(8 * tasks + 1) - 1) / 2)
    block = lambda column: F.pmod(F.hash(column), F.lit(blocks))
    low, high = F.least(block("a"), block("b")), F.greatest(block("a"), block("b"))
    other = one.select("m", F.col("a").alias("b"), F.col("size").alias("size_b"), F.col("mask").alias("mask_b"))
    return (one.join(other, "m").where("a < b")
            .select("a", "b", (high * (high + 1) / 2 + low).cast("int").alias("part"), (F.col("size") + F.col("size_b")).alias("sizes"),
                    F.bit_count(F.col("mask").bitwiseAND(F.col("mask_b"))).alias("busy_shared"))
            .repartitionById(blocks * (blocks + 1) // 2, "part"))


def _through_busy_members(groups: DataFrame, k: int) -> DataFrame:
    """Each group with the smallest groups that share busy members with it, one list per number of these."""
    other = groups.select(F.col("a").alias("b"), F.col("size").alias("size_b"), F.col("mask").alias("mask_b"))
    smallest = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy("size_b", "b"))
    per_mask = other.where("mask_b > 0").withColumn("r", smallest(["mask_b"])).where(F.col("r") <= k + 1).drop("r")
    masks = per_mask.select(F.col("mask_b").alias("mask")).distinct()
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("mask_b"))).cast("long")
    # both sides are bounded: one row per mask, and k + 1 groups per mask
    lists = (masks.join(F.broadcast(per_mask), F.col("mask").bitwiseAND(F.col("mask_b")) != 0)
             .withColumn("shared", shared).withColumn("r", smallest(["mask", "shared"])).where(F.col("r") <= k + 1))
    return (groups.join(F.broadcast(lists.select("mask", "b", "size_b", "shared")), "mask").where("a <> b")
            .select("a", "b", (F.col("size") + F.col("size_b")).alias("sizes"), "shared"))
