"""A Merkle manifest: one digest for a table, and for every row the proof that it belongs to it.

Rows are leaves, ordered within their group.  A block of consecutive nodes keeps
each of its levels as one string of hexadecimal digests.  Fixed-width substrings
of a level are hashed to the next one, and those on either side of a node are its
siblings.  The blocks' top digests are the nodes of the next tier, until one is
left for each group; the groups' digests make the root in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confab.llm.tables import numbered, saved

#: Nodes of a block at most; a level of that many digests is a string of 16 KB.
BLOCK_NODES = 256
_DIGEST = 64


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if NULL, else as its length in bytes, ``:`` and its text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Blocks of consecutive nodes with their ``levels``; those of a group with one block end at a single digest."""
    height = 1
    while fanout ** (height + 1) <= BLOCK_NODES:
        height += 1
    size, run = fanout**height, fanout * _DIGEST
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("members")
    blocks = nodes.groupBy("family", F.expr(f"position div {size}").alias("block")).agg(members)
    blocks = blocks.join(nodes.groupBy("family").agg(F.count("*").alias("nodes")), "family")
    parents = f"transform(sequence(0, (length(element_at(levels, -1)) - 1) div {run}), i -> sha2(substring(element_at(levels, -1), int(i * {run} + 1), {run}), 256))"
    levels = f"""aggregate(sequence(1, {height}), array(array_join(members.digest, '')), (levels, j) ->
        if(nodes > {size} or length(element_at(levels, -1)) > {_DIGEST}, concat(levels, array(array_join({parents}, ''))), levels))"""
    return blocks.select("family", "block", "members", F.expr(levels).alias("levels"))


def _tiers(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks from the leaves up, and the one digest that is left for each family."""
    tiers = []
    while not tiers or not nodes.where("position > 0").isEmpty():
        tiers.append(saved(_blocks(nodes, fanout), "merkle-blocks"))
        nodes = tiers[-1].select("family", F.col("block").alias("position"), F.element_at("levels", -1).alias("digest"), F.lit(None).cast("int").alias("item"))
    return tiers, nodes


def _descend(tiers: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves, each with its siblings before those of ``above`` (``family, position, siblings`` and what else it has)."""
    width = f"{_DIGEST} * cast(power({fanout}, j) as int)"
    node = f"cast(floor((member.position % power({fanout}, size(levels) - 1)) / power({fanout}, j)) as int)"
    start = f"({node} - {node} % {fanout})"
    own = f"""transform(sequence(0, size(levels) - 1), j -> struct(
        substring(levels[j], {start} * {_DIGEST} + 1, {node} % {fanout} * {_DIGEST}) as left,
        substring(levels[j], ({node} + 1) * {_DIGEST} + 1, ({fanout} - 1 - {node} % {fanout}) * {_DIGEST}) as right))"""
    for blocks in reversed(tiers):
        kept = [c for c in above.columns if c not in ("family", "position", "siblings", "digest", "item")]
        rows = blocks.join(above.drop("digest", "item").withColumnRenamed("position", "block"), ["family", "block"])
        rows = rows.select("family", "levels", "siblings", *kept, F.explode("members").alias("member"))
        siblings = F.expr(f"concat(slice({own}, 1, size(levels) - 1), siblings)").alias("siblings")
        above = rows.select("family", "member.position", "member.digest", "member.item", siblings, *kept)
    return above


def manifest(rows: DataFrame, key: str, group: str, digest: Column, keep: Sequence[str] = (), fanout: int = 2) -> DataFrame:
    """The tree over all rows: ``key``, the ``keep`` columns, ``leaf, siblings, subroot, root``.

    ``digest`` gives a row's leaf.  Within a ``group``, leaves ascend by ``key``
    (NULL first; rows with equal keys by digest); each ``fanout`` consecutive nodes
    are hashed together, the last run may be shorter, until one is left, the
    ``subroot``.  The subroots, ordered by group (NULL first), give the ``root``
    likewise.  ``siblings`` lists the digests on the ``left`` and ``right`` of the
    row's node at every level from the leaf up: what ``fold`` needs to reach the
    root.  Repeated rows are leaves of their own; an empty table gives no rows.
    """
    item = F.struct(F.col(key), *[F.col(name) for name in keep]).alias("item")
    leaves = saved(rows.select(F.struct(F.col(group)).alias("family"), F.col(key).alias("key"), digest.alias("digest"), item), "leaves")
    tiers, subroots = _tiers(numbered(leaves, "family", "key", "digest"), fanout)
    families = subroots.select(F.struct(F.lit(0)).alias("family"), F.col("family").alias("item"), "digest")
    group_tiers, root = _tiers(numbered(families, "family", "item"), fanout)
    root = root.select("family", "position", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<left string, right string>>)").alias("siblings"))
    groups = _descend(group_tiers, root, fanout).select(F.col("item").alias("family"), F.lit(0).cast("long").alias("position"), "siblings", F.col("digest").alias("subroot"), "root")
    return _descend(tiers, groups, fanout).select("item.*", F.col("digest").alias("leaf"), "siblings", "subroot", "root")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to; another than the manifest's if the row was changed."""
    return F.aggregate(siblings, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a row, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda at: F.concat(at["left"], at["right"])), ""), 256)
