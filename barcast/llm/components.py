"""Connected components, and groups of rows that are linked through shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.storage import stored

#: Buckets with at most this many pairs across components have all of them compared.
PAIRS_AT_ONCE = 500
#: Pivots of each larger bucket.
PIVOTS = 2


def components(links: DataFrame) -> DataFrame:
    """Union-find over links ``a, b``: ``node, component`` with each component's smallest node.

    Every pass points each node's neighbours at the smallest one around it, first from
    above, then from below; long chains halve, so passes grow with the logarithm of the
    longest chain.  All steps are aggregations and joins; nothing is held in one place.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def shared_buckets(members: DataFrame) -> DataFrame:
    """Those of ``members`` whose ``bucket`` has others too, with its size ``n``; all rows are shuffled once."""
    return members.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1")


def with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs with the columns of both nodes, marked ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in table.columns if c != "node")), side)
    return pairs


def connect(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame], rarest: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components of nodes linked by pairs that share a bucket and that ``confirm`` keeps.

    ``shared`` has ``bucket, node, size`` for buckets of several nodes; only sizes within a
    factor of 3/4 can match.  ``confirm`` takes and returns distinct pairs ``a, b``.
    Comparing all pairs of a large bucket would take the square of its size, so members are
    compared with one pivot of their bucket, the smallest node.  A node of many buckets
    first meets only the pivot that most of them have.  Members that this joins need no
    comparison with each other, so just buckets still open use their own pivots.  Of what is left, buckets with few pairs across components have all
    of them compared, and larger ones take PIVOTS new pivots.  Nodes of buckets that are
    still large mostly share something common without being similar.  They meet again in
    finer buckets, one for each of their ``rarest`` shingles (``bucket, node, size, at``
    for a table of nodes), where every pair with ``percent`` similarity shares one, so no
    link is lost.  Returns ``node, component``.
    """
    close = "component != other_component and 4 * least(size, other_size) >= 3 * greatest(size, other_size)"
    tests = _with_pivots(shared.withColumn("component", F.col("node")), [F.col("node")]).where(close)
    tests = tests.groupBy("node", "other").agg(F.count("*").alias("n")).groupBy("node").agg(F.max_by("other", F.struct("n", "other")).alias("other"))
    links = _confirmed(tests, confirm)
    found = stored(components(links), "components")
    left = _open(shared, found)
    links = links.union(_confirmed(_with_pivots(left, [F.col("node")]).where(close), confirm))
    found = stored(components(links), "components")
    left = _open(left.select(shared.columns), found)
    if left.isEmpty():
        return found
    large = left.where(f"pairs > {PAIRS_AT_ONCE}")
    tests = _with_pivots(large, [F.xxhash64("node", "bucket", F.lit(i)) for i in range(PIVOTS)])
    tests = tests.union(_across(left.where(f"pairs <= {PAIRS_AT_ONCE}"), percent).select(tests.columns))
    links = links.union(_confirmed(tests.where(close), confirm))
    found = stored(components(links), "components")
    if large.isEmpty():
        return found
    left = _open(large.select(shared.columns), found)
    few = _across(left.where(f"pairs <= {PAIRS_AT_ONCE}"), percent).where(close).select("node", "other")
    crowd = left.where(f"pairs > {PAIRS_AT_ONCE}").select("node").distinct()
    # Sets have no more in common than what follows the first shingle that they share.
    enough = f"{100 + percent} * least(size - at, other_size - other_at) >= {percent} * (size + other_size)"
    fine = _across(_open(rarest(crowd), found), percent).where(enough).select("node", "other")
    return stored(components(links.union(_confirmed(few.union(fine), confirm))), "components")


_OTHER = {"node": "other", "size": "other_size", "component": "other_component"}


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of a bucket that are in different components; members of one never meet.

    Members meet only if the largest set of each side could have enough in common with the
    smallest of the other for ``percent`` similarity, so most components are never expanded.
    """
    shared = F.col("size") - (F.col("at") if "at" in members.columns else F.lit(0))  # members from the bucket's shingle on
    parts = members.groupBy("bucket", "component").agg(F.max(shared).alias("most"), F.min("size").alias("least"))
    others = parts.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("component", "most", "least")))
    could = f"{100 + percent} * least(most, other_most) >= {percent} * (least + other_least)"
    parts = parts.join(others, "bucket").where("component < other_component").where(could).select("bucket", "component", "other_component")
    others = members.select("bucket", *(F.col(c).alias(_OTHER.get(c, f"other_{c}")) for c in members.columns if c != "bucket"))
    return parts.join(members, ["bucket", "component"]).join(others, ["bucket", "other_component"])


def _with_pivots(members: DataFrame, orders: list[Column]) -> DataFrame:
    """Members next to those of their bucket that are first in each order."""
    firsts = [F.min(F.struct(order.alias("order"), "node", "size", "component")) for order in orders]
    pivots = members.groupBy("bucket").agg(F.array(*firsts).alias("p")).select("bucket", F.explode("p").alias("p"))
    pivots = pivots.select("bucket", *(F.col(f"p.{c}").alias(o) for c, o in _OTHER.items()))
    return members.join(pivots, "bucket").select("bucket", *_OTHER, *_OTHER.values())


def _confirmed(tests: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    pairs = tests.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    return stored(confirm(pairs), "confirmed")


def _open(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the number of pairs across them."""
    labelled = stored(shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "labelled")
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    pairs = parts.groupBy("bucket").agg(F.expr("(sum(n) * sum(n) - sum(n * n)) / 2").alias("pairs")).where("pairs > 0")
    return stored(labelled.join(pairs, "bucket"), "open-buckets")
