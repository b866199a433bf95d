"""Connected components of large graphs, and the linking of contour pieces.

Components are found with the alternating large-star / small-star algorithm
(Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii: "Connected Components
in MapReduce and Beyond", SoCC 2014).  It converges in O(log^2 n) rounds even
on long chains, where plain minimum-label propagation needs as many rounds as
the chain is long.  Each round is a pre-aggregated minimum per node and a join; no
neighbour list is ever collected.  The minima are stored before they are
joined: adaptive execution can split a very common key in a join of stored
tables, but not in one where a side is an aggregate by the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailframe.runtime import stage


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbourhood member.

    Duplicates are left in; the small-star step that always follows removes them.
    """
    directed = _both_directions(edges)
    smallest = stage(directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "node-minima")
    larger = directed.filter(F.col("b") > F.col("a"))
    return larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = stage(oriented.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "node-minima")
    to_min = oriented.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    self_to_min = smallest.select("a", F.col("m").alias("b"))
    return to_min.unionByName(self_to_min).filter(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and two independent sums of hashes."""
    hashes = [F.sum(F.xxhash64(F.lit(salt), "a", "b").cast("decimal(20,0)")) for salt in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *hashes).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has columns ``a`` and ``b`` (ids,
    undirected).  Returns ``id`` and ``component``.
    """
    current = stage(edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct(), "edges")
    before, now = None, _fingerprint(current)
    while now != before:
        current = stage(_small_star(stage(_large_star(current), "large-star")), "small-star")
        before, now = now, _fingerprint(current)
    # Converged: every edge joins a node to its component's least id.
    labels = _both_directions(current).groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
    return nodes.select("id").join(labels, "id", "left").select(
        "id", F.least(F.coalesce(F.col("m"), F.col("id")), F.col("id")).alias("component")
    )


def link_contour_pieces(contours: DataFrame) -> DataFrame:
    """Group contour pieces that continue one another into whole lines.

    Pieces touch when their heights are equal and an end point of one equals
    an end point of the other exactly.  Each line is a connected group of
    touching pieces; ``line_id`` is its least gid and ``pieces`` its size.
    Pieces without points or with a NULL or NaN height take no part.
    """
    usable = contours.filter(
        F.col("the_geom").isNotNull() & (F.size("the_geom") > 0) & F.col("height").isNotNull() & ~F.isnan("height")
    )
    ends = usable.select(
        F.col("gid"),
        F.col("height"),
        F.explode(F.array(F.get("the_geom", 0), F.element_at("the_geom", -1))).alias("p"),
    ).select("gid", "height", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    # All pieces meeting at one end point form a star around the least of them,
    # which keeps the edge count linear however many pieces share the point.
    hubs = ends.groupBy("height", "x", "y").agg(F.min("gid").alias("hub"))
    edges = ends.join(hubs, ["height", "x", "y"]).select(F.col("gid").alias("a"), F.col("hub").alias("b"))
    labels = connected_components(usable.select(F.col("gid").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("pieces"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("gid"), F.col("component").alias("line_id"), "pieces"
    )
