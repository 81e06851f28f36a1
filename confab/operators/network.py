"""Who meets whom: the collaboration network and its connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confab.operators.reports import extracted


def call_names(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Distinct ``(call_id, name)`` of extracted calls; a name listed twice on a call counts once."""
    ids = extracted(calls).select(F.col("id").alias("call_id"))
    return (
        participants.select("call_id", "name")
        .filter(F.col("name").isNotNull())
        .join(ids, "call_id", "left_semi")
        .distinct()
    )


def collaboration_network(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Unordered name pairs sharing extracted calls, with the number of calls they share.

    Pairs are formed within one call only (a self-join on ``call_id``, each
    pair once with ``name_a < name_b``), so the work per call is bounded by
    that call's roster, and the per-pair counts are combined map-side.
    """
    cn = call_names(calls, participants)
    a = cn.select("call_id", F.col("name").alias("name_a"))
    b = cn.select("call_id", F.col("name").alias("name_b"))
    return (
        a.join(b, "call_id")
        .filter(F.col("name_a") < F.col("name_b"))
        .groupBy("name_a", "name_b")
        .agg(F.count(F.lit(1)).alias("calls_together"))
    )


def _star_edges(cn: DataFrame) -> DataFrame:
    """Connect every name of a call to the call's smallest name: same components, k-1 edges per call."""
    hub = cn.groupBy("call_id").agg(F.min("name").alias("hub"))
    return (
        cn.join(hub, "call_id")
        .filter(F.col("name") != F.col("hub"))
        .select(F.col("name").alias("u"), F.col("hub").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v")
    )
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centre).filter(F.col("u") != F.col("v")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    """Number of edges and a hash of them that doesn't depend on their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component label (smallest node) of every node that has an edge: ``node, label``.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) shrink every component to a
    star around its smallest node in a logarithmic number of rounds.  Each
    round is a few shuffles of the edge list, and the edges are checkpointed
    to the shared checkpoint folder so the lineage stays short and a lost
    executor only costs the current round.
    """
    current = edges.checkpoint(eager=True)
    state = None
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        before, state, current = state, _checksum(nxt), nxt
        if state == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("label"))


def collaboration_groups(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Every name on an extracted call with its group (smallest name of its component) and group size."""
    cn = call_names(calls, participants)
    labels = connected_components(_star_edges(cn))
    names = cn.select("name").distinct()
    grouped = names.join(labels.withColumnRenamed("node", "name"), "name", "left").select(
        "name", F.coalesce("label", "name").alias("group_name")
    )
    sizes = grouped.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_name").select("name", "group_name", "group_size")


# Reference SQL (DuckDB): pairs of names on common extracted calls.
COLLABORATION_NETWORK_SQL = """
WITH cn AS (
  SELECT DISTINCT p.call_id, p.name FROM call_participants p JOIN calls c ON c.id = p.call_id
  WHERE c.status = 'extracted' AND p.name IS NOT NULL
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS calls_together
FROM cn a JOIN cn b ON a.call_id = b.call_id AND a.name < b.name
GROUP BY a.name, b.name
"""
