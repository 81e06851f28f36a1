"""The trie of all conversation prefixes, with totals for every subtree.

A node is named by its smallest member and its depth.  The nodes of one name form
a path, so tours run mostly between neighbours in that order.  Each node has an
arc that enters it and one that leaves it; linked by first child and next sibling
they make one tour of the trie.  Tasks rank the runs of arcs that lie in their own
range of names, a few joins rank the runs by pointer jumping, and what lies
between a node's two arcs in the tour is its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confab.llm.tables import numbered, saved

#: Siblings, or members that end at one node, are handled in groups of so many consecutive ids.
_GROUP_IDS = 10_000
_NODE = ["depth", "a", "b"]
_SUMS = ["arcs", "leaves", "saved"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn its ``depth`` and two hashes ``a, b`` of the turns up to it, and ``last_a, last_b`` of those before it."""
    text = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select(F.struct("conv_id").alias("conversation"), "turn", text.alias("said"))
    rows = rows.select("conversation", "turn", F.col("said.role").alias("role"), F.col("said.text").alias("text"))
    order = saved(rows.select("*", F.octet_length("text").cast("long").alias("bytes")), "turns")
    placed = numbered(order, "conversation", "turn", "role", "text")
    # Each turn's hash depends on its place, so the exclusive or of several stands for their sequence.
    turn = lambda seed: F.xxhash64(F.lit(seed), "position", "role", "text")
    placed = placed.select("conversation", "part", "position", "bytes", turn(1).alias("x"), turn(2).alias("y"))
    so_far = Window.partitionBy("part", "conversation").orderBy("position")
    local = placed.select("*", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    # Only conversations that go on from one part to the next need what the earlier parts hold.
    parts = placed.groupBy("part", "conversation").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.min("position").alias("first"))
    earlier = Window.partitionBy("conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", "conversation", "first", F.bit_xor("x").over(earlier).alias("before_a"), F.bit_xor("y").over(earlier).alias("before_b"))
    both = local.join(carried.where("first > 0").drop("first"), ["part", "conversation"], "left")
    whole = lambda name: F.col(name).bitwiseXOR(F.coalesce(F.col(f"before_{name}"), F.lit(0))).alias(name)
    both = both.select("conversation.conv_id", (F.col("position") + 1).alias("depth"), "bytes", "x", "y", whole("a"), whole("b"))
    return both.select("conv_id", "depth", "bytes", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("last_a"), F.col("b").bitwiseXOR(F.col("y")).alias("last_b"))


def _ends(prefixes: DataFrame, everyone: DataFrame) -> DataFrame:
    """SHA-256 of the ids, joined by commas, of the conversations that end at each node."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end"))
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("end", root).alias("end"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    groups = ends.groupBy("end", F.expr(f"floor(conv_id / {_GROUP_IDS})").alias("ids_from")).agg(ids)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in [*_NODE, "ids"])):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in [*node, digest.hexdigest()]], [*_NODE, "ends_sha256"])

    # Ids of one node stream through one task, since SHA-256 can't be computed in parts; none are kept in memory.
    sorted_groups = groups.select("end.*", "ids_from", "ids").repartition(*_NODE).sortWithinPartitions(*_NODE, "ids_from")
    return sorted_groups.drop("ids_from").mapInArrow(digests, "depth long, a long, b long, ends_sha256 string")


def _nodes(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """The trie's nodes with their parent, first child and next sibling by ``conv_id``."""
    prefixes = saved(_prefixes(turns), "prefixes")
    same = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.max("last_a").alias("last_a"), F.max("last_b").alias("last_b")
    )
    zero = [F.lit(0).cast("long").alias(name) for name in _NODE]
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*zero, "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"), F.lit(None).cast("long").alias("last_a"), F.lit(None).cast("long").alias("last_b"))
    nodes = saved(same.unionByName(root), "nodes").withColumn("ids_from", F.expr(f"floor(conv_id / {_GROUP_IDS})"))
    # Children of one node are met in groups of limited size, however many there are.
    family = [(F.col("depth") - 1).alias("parent_depth"), F.col("last_a").alias("parent_a"), F.col("last_b").alias("parent_b"), "ids_from"]
    keys = ["parent_depth", "parent_a", "parent_b"]
    children = nodes.where("depth > 0").select("*", *family[:3])
    groups = children.groupBy(*keys, "ids_from").agg(F.min("conv_id").alias("first"), F.count("*").alias("children"))
    parents = groups.groupBy(*keys).agg(F.min("first").alias("first_child"), F.sum("children").alias("n_children"))
    named = parents.toDF(*_NODE, "first_child", "n_children")
    nodes_with_children = saved(nodes.join(named, _NODE, "left").join(_ends(prefixes, everyone), _NODE, "left"), "parents")
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("ids_from")).alias("next_group")
    names = nodes_with_children.where("n_children > 0").select(*[F.col(name).alias(key) for name, key in zip(_NODE, keys)], F.col("conv_id").alias("parent_conv_id"))
    groups = groups.select(*keys, "ids_from", following).join(names, keys)
    beside = F.lead("conv_id").over(Window.partitionBy(*keys, "ids_from").orderBy("conv_id")).alias("beside")
    linked = nodes_with_children.select("*", *family[:3]).select("*", beside).join(groups, [*keys, "ids_from"], "left")
    return linked.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "first_child",
        F.when(F.col("depth") > 0, F.coalesce("beside", "next_group")).alias("next_sibling"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


_ARC = "struct<conv_id: long, step: long>"


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to nodes sorted by name the places of their arcs ``enter`` and ``leave``.

    An arc is named by ``conv_id`` and ``step``, twice the depth and one more for
    leaving.  Its place is the run of arcs that it belongs to, named by its first
    arc, and the sums over the run up to it; the run's last arc names the ``next`` run.
    """
    table = pa.Table.from_batches(list(batches))
    if not len(table):
        return
    column = lambda name: table[name].fill_null(-1).to_numpy()
    conv, depth, n_children = column("conv_id"), column("depth"), column("n_children")
    next_conv = np.empty(2 * len(conv), np.int64)
    next_step = np.empty(2 * len(conv), np.int64)
    parent, has_parent = column("parent_conv_id"), depth > 0
    sibling, has_sibling = column("next_sibling"), table["next_sibling"].is_valid().to_numpy()
    next_conv[::2] = np.where(n_children > 0, column("first_child"), conv)
    next_step[::2] = np.where(n_children > 0, 2 * depth + 2, 2 * depth + 1)
    next_conv[1::2] = np.where(has_sibling, sibling, parent)
    next_step[1::2] = np.where(has_sibling, 2 * depth, 2 * depth - 1)
    # Nodes of one conv_id lie side by side with consecutive depths.
    names, first, count = np.unique(conv, return_index=True, return_counts=True)
    at = np.minimum(np.searchsorted(names, next_conv), len(names) - 1)
    row = next_step // 2 - depth[first[at]]
    here = (names[at] == next_conv) & (row >= 0) & (row < count[at]) & (next_step >= 0)
    target = 2 * (first[at] + row) + next_step % 2
    before = np.arange(len(target))
    before[target[here]] = np.flatnonzero(here)
    own = np.zeros((len(_SUMS), len(target)), np.int64)
    own[0] = 1
    own[1, ::2] = n_children == 0
    own[2, ::2] = column("saving")
    starts = before == np.arange(len(before))
    sums = np.where(starts, 0, own[:, before])
    while not starts[before].all():
        sums += sums[:, before]
        before = before[before]
    run_conv, run_step = conv[before // 2], 2 * depth[before // 2] + before % 2
    total = sums + own
    arc = lambda c, s, mask=None: pa.StructArray.from_arrays([pa.array(c), pa.array(s)], ["conv_id", "step"], mask=mask)
    for side, name in enumerate(["enter", "leave"]):
        pick = slice(side, None, 2)
        upto = sums[:, pick] if side == 0 else total[:, pick]
        last = ~here[pick]
        following = arc(next_conv[pick], next_step[pick], pa.array(~last | (next_step[pick] < 0)))
        ends = pa.StructArray.from_arrays([pa.array(x) for x in total[:, pick]], _SUMS, mask=pa.array(~last))
        place = pa.StructArray.from_arrays([arc(run_conv[pick], run_step[pick]), *[pa.array(x) for x in upto], following, ends], ["run", *_SUMS, "next", "total"])
        table = table.append_column(name, place)
    yield from table.to_batches(max_chunksize=10_000)


def _before_runs(places: DataFrame) -> DataFrame:
    """For each run but the first, the sums over all earlier runs of the tour, by pointer jumping."""
    tails = places.select(F.explode(F.array("enter", "leave")).alias("arc")).where("arc.total is not null and arc.next is not null")
    runs = saved(tails.select(F.col("arc.next").alias("run"), F.col("arc.run").alias("last"), *[F.col(f"arc.total.{s}").alias(s) for s in _SUMS]), "runs")
    while not runs.where("last is not null").isEmpty():
        earlier = runs.select(F.col("run").alias("last"), F.col("last").alias("jump"), *[F.col(s).alias(f"earlier_{s}") for s in _SUMS])
        sums = [(F.col(s) + F.coalesce(f"earlier_{s}", F.lit(0))).alias(s) for s in _SUMS]
        runs = saved(runs.join(earlier, "last", "left").select("run", F.col("jump").alias("last"), *sums), "runs")
    return runs.drop("last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id, turn, role, text``, ``conversations`` the ``conv_id`` of
    all conversations if some have no turns.  Turns are ordered by ``turn`` (NULL
    first), equal ones by role and text; NULL roles and texts count as empty.
    ``conv_id`` must be a whole number and not NULL.

    Returns ``conv_id, depth`` (the node: its smallest member and number of turns),
    ``parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256`` and
    ``enter, leave``, its places in the tour: a node's subtree are the nodes whose
    ``enter`` lies between its own two.  ``saved_tokens`` adds up, over the subtree,
    the bytes of each node's last text times its members but one, which is what
    processing shared prefixes once saves.  No conversations give no rows.
    """
    everyone = (turns if conversations is None else conversations).select("conv_id").distinct()
    nodes = _nodes(turns, everyone)
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    place = f"struct<run: {_ARC}, {', '.join(f'{s}: long' for s in _SUMS)}, next: {_ARC}, total: struct<{', '.join(f'{s}: long' for s in _SUMS)}>>"
    dealt = saved(nodes, "linked-nodes").repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    places = saved(dealt.mapInArrow(_rank_runs, f"{kind}, enter {place}, leave {place}"), "places")
    before = _before_runs(places)
    for side in ("enter", "leave"):
        named = before.select(F.col("run").alias(f"{side}_run"), F.struct(*_SUMS).alias(f"{side}_before"))
        places = places.withColumn(f"{side}_run", F.col(f"{side}.run")).join(named, f"{side}_run", "left")

    def at(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}") + F.coalesce(F.col(f"{side}_before.{name}"), F.lit(0))

    return places.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (at("leave", "leaves") - at("enter", "leaves")).alias("n_leaves"),
        (at("leave", "saved") - at("enter", "saved")).alias("saved_tokens"), "ends_sha256",
        at("enter", "arcs").alias("enter"), (at("leave", "arcs") - 1).alias("leave"),
    )
