"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwright.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges (a, b) with a > b.

    Large star: every neighbour above a node is linked to the smallest of the node
    and its neighbours. Small star: a node and its smaller neighbours are linked to
    the smallest of them. The smallest is found by an aggregation and joined back,
    so a node with any number of neighbours is never gathered in one place.
    """
    if large:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Links to smaller neighbours are made from the neighbour's side.
        return moved.where("a > b").distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a")
    own = least.select("a", F.col("m").alias("b"))
    return own.union(moved.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge; the component is named by its
    smallest node. `edges` has two columns of one ordered type, in any direction;
    repeated edges, loops and nulls do no harm, and no edges give an empty result.

    Each round is written to shared storage. The steps end when a round changes
    nothing, after a number of rounds that grows with the logarithm of the largest
    component; star-shaped input needs two.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = stored(pairs.where("a > b").distinct(), "edges")
    state = _state(now)
    while state[0]:
        now = stored(_star(_star(now, large=True), large=False), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the edges: one row for the whole table."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def bucket_components(
    members: DataFrame,
    links: Callable[[DataFrame], DataFrame],
    near: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """(node, component) of items that verified links connect within shared buckets.

    `members` has columns id and band, one row for each bucket an item is in. `links`
    gets candidate pairs (a, b), a > b, and returns those that hold. Each item is first
    compared with the smallest one of its bucket, and the links give first components.
    Where a bucket still spans several, the pairs across them are compared as well. A
    large group of copies is one component by then: the pairs within it are never
    listed, and no link between components is missed.

    If `near` is given, members have a column print too, and pairs across components
    whose prints are not near each other are left out.
    """
    carried = ["print"] if near else []
    # Most buckets hold one item. They are found by counts, which are small to shuffle.
    shared = members.groupBy("band").agg(F.count("*").alias("items")).where("items > 1")
    buckets = stored(members.join(shared, "band").select("band", "id", *carried), "buckets")
    leaders = buckets.groupBy("band").agg(F.min("id").alias("leader"))
    pairs = buckets.join(leaders, "band").where("id > leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    first = links(pairs.distinct())
    groups = stored(connected_components(first), "groups")

    placed = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"), *carried
    )
    spread = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = stored(placed.join(spread.where("low < high").select("band"), "band", "left_semi"), "open")
    other = rest.select(
        "band", F.col("id").alias("b"), F.col("component").alias("other"), *(F.col(c).alias("other_print") for c in carried)
    )
    across = rest.join(other, "band").where("component < other")
    if near:
        across = across.where(near(F.col("print"), F.col("other_print")))
    across = across.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"))
    return connected_components(first.union(links(across.distinct())))
