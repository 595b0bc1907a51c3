"""Iterative graph walks over DataFrames: chain roots by pointer jumping and connected
components by linking neighbours to the least of them.

Each round is one distributed join; the driver only decides when to stop, from one small
aggregate per round. State is checkpointed to the shared folder every round so lineage
stays one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.session import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def chain_roots(nodes: DataFrame, id_col: str = "listing_id",
                parent_col: str = "parent_id") -> DataFrame:
    """Resolve each node to the end of its parent chain.

    Returns ``(id, root_id, depth, ends)``: ``ends`` is ``root`` (a NULL parent was
    reached), ``missing`` (a parent id naming no node; ``root_id`` is the last existing
    node) or ``cycle`` (a node is revisited; ``root_id`` is the least id on the loop and
    ``depth`` NULL). Pointer jumping doubles the covered path length every round, so a
    chain of length L resolves in about log2(L) rounds. When a round finishes no node and
    every open pointer spans at least as many steps as there are open nodes, those nodes
    lie on or behind a loop: a path without repeats through open nodes is never that long.
    """
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = edges.select(F.col("id").alias("parent"), F.lit(True).alias("parent_exists"))
    start = edges.join(known, "parent", "left")
    terminal = F.col("parent").isNull() | F.col("parent_exists").isNull()
    state = start.select(
        "id",
        F.when(terminal, F.col("id")).otherwise(F.col("parent")).alias("anc"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("id").alias("pmin"),
        terminal.alias("done"),
        F.when(terminal, F.col("id")).alias("root"),
        F.when(terminal, F.lit(0)).cast("long").alias("depth"),
        F.when(F.col("parent").isNull(), F.lit("root"))
         .when(terminal, F.lit("missing")).alias("ends"))
    state, was_open = _cut(state), None
    while True:
        stats = (state.filter(~F.col("done"))
                 .agg(F.count(F.lit(1)).alias("open"), F.min("dist").alias("shortest")).first())
        if stats["open"] == 0 or (stats["open"] == was_open and stats["shortest"] >= stats["open"]):
            break
        was_open = stats["open"]
        a = state.select(F.col("id").alias("anc"), F.col("anc").alias("a_anc"),
                         F.col("dist").alias("a_dist"), F.col("pmin").alias("a_pmin"),
                         F.col("done").alias("a_done"), F.col("root").alias("a_root"),
                         F.col("depth").alias("a_depth"), F.col("ends").alias("a_ends"))
        stepped = state.join(a, "anc", "left")
        finish = ~F.col("done") & F.col("a_done")
        move = ~F.col("done") & ~F.col("a_done")
        state = _cut(stepped.select(
            "id",
            F.when(move, F.col("a_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(move, F.col("dist") + F.col("a_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(move, F.least("pmin", "a_pmin")).otherwise(F.col("pmin")).alias("pmin"),
            (F.col("done") | finish).alias("done"),
            F.when(finish, F.col("a_root")).otherwise(F.col("root")).alias("root"),
            F.when(finish, F.col("dist") + F.col("a_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(finish, F.col("a_ends")).otherwise(F.col("ends")).alias("ends")))
    # Open nodes point into their loop; the loop's own pointers span all of it.
    loop_min = state.select(F.col("id").alias("anc"), F.col("pmin").alias("loop_min"))
    resolved = state.join(loop_min, "anc", "left")
    return resolved.select(
        F.col("id").alias(id_col),
        F.when(F.col("done"), F.col("root")).otherwise(F.col("loop_min")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ends")).otherwise(F.lit("cycle")).alias("ends"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph of ``(left, right)`` edges.

    Returns ``(id, component)``, one row for every node of an edge between two different
    nodes; ``component`` is the least id of the component. Each round links every node's
    larger neighbours, then its smaller ones, to the least of them. The number of edges does
    not grow, and the rounds grow with the logarithm of the longest path.
    """
    e = _cut(edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .filter(F.col("u") != F.col("v")).distinct())
    state = None
    while True:
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        e = _cut(large.join(least, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").filter(F.col("u") != F.col("v")).distinct())
        before, state = state, e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            roots = e.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return e.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as ``(left, right)`` edges.

    Returns ``(right, label)`` where ``label`` is the least ``right`` id in the component. Each
    ``left`` node links its ``right`` nodes to the least of them.
    """
    e = _cut(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    hubs = e.groupBy("l").agg(F.min("r").alias("hub"))
    found = connected_components(e.join(hubs, "l"), "r", "hub").withColumnRenamed("id", "r")
    return (e.select("r").distinct().join(found, "r", "left")
            .select(F.col("r").alias(right), F.coalesce("component", "r").alias("label")))
