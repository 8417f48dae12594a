"""Graph analytics over transfer edges, as iterative DataFrame jobs.

Each algorithm is a loop of joins and aggregations over edge and vertex
DataFrames.  Spark's driver only counts changed rows to decide when to stop;
no vertex or edge list is ever collected.  Every iteration's state is
written to the shared folder that ``spark.checkpoint.dir`` names, which cuts
the lineage so a lost executor recomputes one iteration, not the whole loop.

Skew: a hot address has many edges, so the joins keyed by address rely on
adaptive execution's skew-join splitting; aggregations are partial per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir

#: Relative error allowed on every PageRank value at the fixed point.
PAGERANK_REL_ERROR = 1e-4


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from the stored table.

    Its size is then that of its files.  A checkpoint would keep the estimate of
    the plan before it, which joins multiply every round until planning alone
    takes forever.
    """
    path = new_work_dir(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct (src, dst) pairs in both directions, self-loops dropped."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label.  Rounds repeat until no label changes.  Input: (src, dst) pairs
    (direction ignored).  Output: vertex, component.
    """
    e = _cut(undirected_edges(edges))
    labels = e.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("nbr_min"))
    labels = _cut(labels.select("vertex", F.least("vertex", "nbr_min").alias("component")))
    while True:
        spread = e.join(labels.withColumnRenamed("vertex", "dst"), "dst").groupBy(F.col("src").alias("vertex")).agg(
            F.min("component").alias("c1")
        )
        step = labels.join(spread, "vertex", "left").select(
            "vertex", F.least("component", F.coalesce("c1", "component")).alias("component")
        )
        jump = step.alias("a").join(step.alias("b"), F.col("a.component") == F.col("b.vertex"), "left").select(
            F.col("a.vertex").alias("vertex"), F.least(F.col("a.component"), F.coalesce(F.col("b.component"), F.col("a.component"))).alias("component")
        )
        jump = _cut(jump)
        changed = jump.join(labels.withColumnRenamed("component", "old"), "vertex").filter(F.col("component") != F.col("old")).count()
        labels = jump
        if changed == 0:
            break
    return labels


def smallest_ancestors(arcs: DataFrame) -> DataFrame:
    """For each vertex, the smallest vertex that leads to it, itself included.

    Input: (graph, tail, head), where arcs of different graphs never meet.
    Output: graph, vertex, label.  Each round a vertex hears the labels of the
    vertices before it, and takes over the label of its own label, which leads
    to it too; so long ways need few rounds.
    """
    vertices = arcs.select("graph", F.explode(F.array("tail", "head")).alias("vertex")).distinct()
    labels = _cut(vertices.withColumn("label", F.col("vertex")))
    while True:
        heard = arcs.join(labels.withColumnRenamed("vertex", "tail"), ["graph", "tail"])
        heard = heard.groupBy("graph", F.col("head").alias("vertex")).agg(F.min("label").alias("heard"))
        further = labels.select("graph", F.col("vertex").alias("label"), F.col("label").alias("further"))
        step = labels.join(heard, ["graph", "vertex"], "left").join(further, ["graph", "label"])
        step = _cut(step.select("graph", "vertex", F.least("label", "heard", "further").alias("label"), F.col("label").alias("old")))
        labels = step.drop("old")
        if step.filter("label != old").isEmpty():
            return labels


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """The distinct directed edges (src, dst) from whose end a way leads back to their start.

    Two vertices on one cycle have the same smallest ancestor and the same
    smallest descendant, so edges whose ends differ in these are dropped.  Where
    both are the same vertex, it lies on a cycle with all that have it, and their
    edges are settled.  The rest, free of edges that start nowhere or end
    nowhere, goes through another round.  Edges from a vertex to itself are left
    out.
    """
    rest = edges.select("src", "dst").filter("src != dst").distinct()
    settled = rest.limit(0)
    while True:
        rest = rest.join(rest.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        rest = _cut(rest.join(rest.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        if rest.isEmpty():
            return settled
        arc = lambda ahead, tail, head: F.struct(F.lit(ahead).alias("graph"), F.col(tail).alias("tail"), F.col(head).alias("head"))
        both_ways = rest.select(F.explode(F.array(arc(True, "src", "dst"), arc(False, "dst", "src"))).alias("_a")).select("_a.*")
        ends = smallest_ancestors(both_ways).groupBy("vertex").agg(
            F.max(F.when(F.col("graph"), F.col("label"))).alias("first"), F.max(F.when(~F.col("graph"), F.col("label"))).alias("last")
        )
        rest = rest.join(ends.withColumnRenamed("vertex", "src"), "src").join(ends.toDF("dst", "_first", "_last"), "dst")
        rest = _cut(rest.filter("first = _first and last = _last").select("src", "dst", (F.col("first") == F.col("last")).alias("cycle")))
        settled = settled.unionByName(rest.filter("cycle").drop("cycle"))
        rest = rest.filter("not cycle").drop("cycle")


def pagerank(edges: DataFrame, damping: float = 0.85, rel_error: float = PAGERANK_REL_ERROR) -> DataFrame:
    """PageRank of a weighted directed graph with uniform teleport and the
    rank of vertices without out-edges spread uniformly.

    Input: (src, dst, weight).  Output: vertex, rank (summing to 1).

    The power iteration contracts by ``damping`` per round in L1, so after a
    round that moved the vector by ``delta`` the distance to the fixed point
    is at most ``delta * damping / (1 - damping)``.  Every rank is at least
    ``(1 - damping) / N``, so rounds stop once that bound is below
    ``rel_error`` times the smallest possible rank: each returned rank is
    then within ``rel_error`` of its exact value, at any graph size.

    Vertices are numbered first, so that rounds move numbers and not names.
    """
    spark = edges.sparkSession
    w = _cut(edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")))
    out_w = w.groupBy(F.col("src").alias("vertex")).agg(F.sum("w").alias("out_w"))
    names = w.select(F.col("src").alias("vertex")).union(w.select(F.col("dst").alias("vertex"))).distinct()
    vertices = _cut(names.join(out_w, "vertex", "left").withColumn("id", F.monotonically_increasing_id()))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "vertex string, rank double")
    tails = vertices.select(F.col("vertex").alias("src"), F.col("id").alias("tail"), "out_w")
    heads = vertices.select(F.col("vertex").alias("dst"), F.col("id").alias("head"))
    trans = _cut(w.join(tails, "src").join(heads, "dst").select("tail", "head", (F.col("w") / F.col("out_w")).alias("p")))
    tol = rel_error * (1.0 - damping) ** 2 / (damping * n)
    ranks = _cut(vertices.select("id", F.col("out_w").isNull().alias("ends"), F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("old")))
    while True:
        # The rank held by vertices without out-edges, and how far the last round moved the vector.
        held = F.sum(F.when(F.col("ends"), F.col("rank")))
        dangling, delta = ranks.agg(held, F.sum(F.abs(F.col("rank") - F.col("old")))).first()
        if delta is not None and delta <= tol:
            return vertices.join(ranks, "id").select("vertex", "rank")
        contrib = trans.join(ranks.select(F.col("id").alias("tail"), "rank"), "tail").groupBy(F.col("head").alias("id")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        base = (1.0 - damping) / n + damping * (dangling or 0.0) / n
        rank = F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        ranks = _cut(ranks.join(contrib, "id", "left").select("id", "ends", rank.alias("rank"), F.col("rank").alias("old")))


def bounded_reach(seeds: DataFrame, edges: DataFrame, blocked: DataFrame, max_hops: int) -> DataFrame:
    """Multi-source breadth-first search up to ``max_hops``.

    ``seeds``: (seed); ``edges``: directed (src, dst); ``blocked``: (vertex)
    that can be reached but never expanded.  Output: (seed, vertex, hops) for
    the fewest hops from each seed, seeds themselves at 0.
    """
    e = _cut(edges.select("src", "dst").distinct())
    blocked = blocked.select(F.col("vertex").alias("src")).distinct()
    visited = seeds.select("seed", F.col("seed").alias("vertex"), F.lit(0).alias("hops"))
    frontier = visited
    visited = _cut(visited)
    for h in range(1, max_hops + 1):
        expandable = frontier.join(blocked.withColumnRenamed("src", "vertex"), "vertex", "left_anti")
        nxt = expandable.join(e.withColumnRenamed("src", "vertex"), "vertex").select("seed", F.col("dst").alias("vertex")).distinct()
        nxt = nxt.join(visited.select("seed", "vertex"), ["seed", "vertex"], "left_anti").withColumn("hops", F.lit(h))
        frontier = _cut(nxt)
        visited = _cut(visited.unionByName(frontier))
    return visited


def time_respecting_taint(seeds: DataFrame, transfers: DataFrame, blocked: DataFrame) -> DataFrame:
    """Earliest time each address becomes tainted.

    A transfer (src -> dst at t) taints dst at t when src was tainted at or
    before t; seeds are tainted from the start of time; ``blocked`` vertices
    are never tainted.  Relaxation rounds repeat until no taint time moves
    (taint times only move earlier, among the finitely many transfer times,
    so this ends).  Output: vertex, tainted_at (NULL for seeds).
    """
    t = _cut(transfers.select("src", "dst", "t").join(blocked.select(F.col("vertex").alias("dst")), "dst", "left_anti"))
    taint = _cut(seeds.select(F.col("seed").alias("vertex"), F.lit(None).cast("timestamp").alias("tainted_at"), F.lit(True).alias("is_seed")))
    while True:
        src_state = taint.select(F.col("vertex").alias("src"), F.col("tainted_at").alias("src_at"))
        reach = t.join(src_state, "src").filter(F.col("src_at").isNull() | (F.col("t") >= F.col("src_at")))
        best = reach.groupBy(F.col("dst").alias("vertex")).agg(F.min("t").alias("cand"))
        merged = taint.join(best, "vertex", "full").select(
            "vertex",
            F.when(F.col("is_seed"), F.lit(None).cast("timestamp"))
            .when(F.col("tainted_at").isNull(), F.col("cand"))
            .when(F.col("cand").isNull(), F.col("tainted_at"))
            .otherwise(F.least("tainted_at", "cand"))
            .alias("tainted_at"),
            F.coalesce("is_seed", F.lit(False)).alias("is_seed"),
        )
        merged = _cut(merged)
        changed = (
            merged.join(taint.select("vertex", F.col("tainted_at").alias("old"), F.lit(1).alias("_seen")), "vertex", "left")
            .filter(F.col("_seen").isNull() | ~F.col("tainted_at").eqNullSafe(F.col("old")))
            .count()
        )
        taint = merged
        if changed == 0:
            break
    return taint
