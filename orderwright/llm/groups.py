"""Components of texts of which any two that share a group may be linked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from orderwright.operators.components import connected_components
from orderwright.session import save_step


def linked_in_groups(members: DataFrame, links: DataFrame, near: Callable[[Column, Column], Column],
                     compare: Callable[[DataFrame], DataFrame], growth: int = 16) -> DataFrame:
    """Components of nodes of which any two that share a group may be linked.

    ``members`` has group, node and about, which describes the node; ``links`` (a, b) are known
    already. ``near`` gets two descriptions and is true unless they rule out a link. ``compare``
    gets the pairs (a, b) left and returns those that are linked. No link is lost: a pair is left out only where
    both nodes are in one component by then. In each round some leaders of every group that still
    holds several components meet all its other members, and then leave it. Their number grows by the factor
    ``growth`` with each round, up to all members, so a family of copies is joined by its first
    leaders, and rounds grow with the logarithm of the largest group. Every round reads all members that are left, so
    a large factor pays where ``near`` leaves few pairs to compare.

    Returns ``node, component`` for each node that has a link.
    """
    component, leading, tried = connected_components(links), 4, None
    members = members.select("group", "node", "about")
    while True:
        now = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = (now.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"),
                                            F.max("component").alias("high"))
                   .where("low != high").select("group", "members"))
        members = save_step(now.join(several, "group"), "open-groups")
        if members.isEmpty():
            return component
        # The same nodes lead in all their groups, which makes fewer different pairs.
        leads = F.pmod(F.xxhash64("node", F.lit(leading)), F.lit(1 << 30)) * F.col("members") < leading * (1 << 30)
        members = members.withColumn("leads", leads)
        leaders = members.where("leads").select("group", F.struct("node", "about", "component").alias("top"))
        pairs = (members.join(leaders, "group").where(  # two leaders meet once
            (F.col("component") != F.col("top.component")) & near(F.col("about"), F.col("top.about"))
            & (~F.col("leads") | (F.col("node") < F.col("top.node"))))
            .select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b")).distinct())
        pairs = save_step(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "compared-pairs")
        tried = tried.unionByName(pairs) if tried else pairs
        more = save_step(compare(pairs), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            component = connected_components(links)
        members, leading = members.where("not leads").select("group", "node", "about"), growth * leading
