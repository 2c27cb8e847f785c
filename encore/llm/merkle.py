"""A Merkle manifest of a table: one digest for the whole, and for every row a proof that it belongs to it.

Every row is a leaf. The leaves of a group (a source, say) stand in order, and every 16 neighbours become one node by
hashing their digests, level by level, until one is left; the groups' last nodes make the upper tree in the same way.

A leaf's place in its group, written with base 16, tells where it hangs. Leaves are shuffled once, into blocks of 4,096
neighbours. Inside a block the digits are grouped away from the last to the first, each time nesting the nodes below as
an array of structs, so that a block becomes one row with its whole subtree. The blocks' digests are the leaves of the
next tier, 4,096 times smaller. On the way back every block meets the path above it in a group-by, and arrays are
transformed and exploded into one row per leaf with the digests beside its own path: no row is joined to another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import stored

#: Nodes hashed together, levels of a block, and leaves in it.
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS

_PATH = "array<struct<left:string,right:string>>"


def digest(*columns: str) -> Column:
    """SHA-256 over some columns: ``-`` for null, else the value's length in bytes, a colon and the value."""
    parts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["digest"]), "")


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place in their group from 0, and ``n``, the group's size; no group is sorted in one task."""
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "ranged").withColumn("part", F.shiftright("row", 33))
    parts = ranged.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    in_group = Window.partitionBy("g")
    before = F.coalesce(F.sum("rows").over(in_group.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("g", "p", F.sum("rows").over(in_group).alias("n"), (before - F.col("first")).alias("shift"))
    placed = ranged.join(parts, F.col(group).eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "g", "p", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``group, n, at, digest, item``) as one row per block: ``group, n, block, digest`` and the ``tree`` below."""
    place = {f"d{k}": F.shiftright("at", 4 * k) % FANOUT for k in range(1, LEVELS)}
    rows = nodes.withColumns({"block": F.shiftright("at", 4 * LEVELS), **place, "node": F.struct(F.col("at").alias("place"), "digest", F.col("item").alias("below"))})
    rows = rows.select("group", "n", "block", *place, "node").repartition("group", "block")
    for k in range(LEVELS):
        keys = ["group", "n", "block", *[f"d{i}" for i in range(LEVELS - 1, k, -1)]]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list("node")).alias("tree"))
        # a level exists only while more than one node is left in the group
        up = F.when(F.col("n") > FANOUT**k, F.sha2(_joined(F.col("tree")), 256)).otherwise(F.col("tree")[0]["digest"])
        if k < LEVELS - 1:
            rows = rows.select(*keys[:-1], F.struct(F.col(keys[-1]).cast("long").alias("place"), up.alias("digest"), F.col("tree").alias("below")).alias("node"))
        else:
            rows = rows.withColumn("digest", up)
    return rows


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of the leaves, the blocks of their digests, and so on until every group has one block."""
    tiers = []
    while True:
        tiers.append(blocks := stored(_blocks(nodes), "blocks"))
        more = blocks.where(F.col("n") > BLOCK)
        if more.isEmpty():
            return tiers
        nodes = more.select("group", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), "digest", F.lit(None).cast("string").alias("item"))


def _ends(tiers: list[DataFrame]) -> DataFrame:
    """The last node of every group, and the tier where it stands."""
    return reduce(DataFrame.unionByName, [t.where(F.col("n") <= BLOCK).select("group", "digest", F.lit(k).alias("tier")) for k, t in enumerate(tiers)])


def _proofs(tiers: list[DataFrame], ends: DataFrame, tops: list[str]) -> DataFrame:
    """``group, item, digest, path`` of every leaf; ``ends`` has ``group, tier, path`` and the columns ``tops``, which are handed down."""
    above = None
    for tier in range(len(tiers) - 1, -1, -1):
        given = ends.where(F.col("tier") == tier).select("group", F.lit(0).cast("long").alias("block"), "path", *tops)
        given = given if above is None else given.unionByName(above.select("group", F.col("place").alias("block"), "path", *tops))
        rows = tiers[tier].select("group", "block", "n", "tree").unionByName(given, allowMissingColumns=True)
        rows = rows.groupBy("group", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("n", "tree", "path", *tops)])
        for k in range(LEVELS - 1, -1, -1):
            beside = lambda x, i: F.struct(
                x.alias("node"), F.array_join(F.transform(F.slice("tree", F.lit(1), i), lambda y: y["digest"]), "").alias("left"),
                F.array_join(F.transform(F.slice("tree", i + 2, F.lit(FANOUT)), lambda y: y["digest"]), "").alias("right"),
            )
            rows = rows.withColumn("one", F.explode(F.transform("tree", beside)))
            step = F.when(F.col("n") > FANOUT**k, F.array(F.struct(F.col("one.left"), F.col("one.right")))).otherwise(F.array().cast(_PATH))
            rows = rows.select("group", "n", F.col("one.node").alias("node"), F.concat(step, "path").alias("path"), *tops)
            if k:
                rows = rows.withColumn("tree", F.col("node.below"))
        above = rows.select("group", F.col("node.place").alias("place"), F.col("node.digest").alias("digest"), F.col("node.below").alias("item"), "path", *tops)
    return above


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of its group), ``root`` and ``path``: per level, the digests left and right of the own one.

    Leaves stand by ``order`` inside their group, then by ``leaf``; groups stand by name in the order of their UTF-8
    bytes; nulls come first. A group of one leaf has that leaf as its subroot, a table of one group that subroot as
    its root. Repeated rows are leaves of their own. All columns stay; earlier ones named like the new ones are
    replaced. They should be small: they travel with the leaf. An empty table has no rows.
    """
    leaves = leaves.drop("subroot", "root", "path")
    item = F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(leaves.columns)])
    rows = leaves.select(F.col(group).cast("string").alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), item.alias("item"))
    tiers = _tiers(_placed(rows, "group", ["order", "digest"]))

    groups = _ends(tiers).select(F.lit(0).alias("all"), F.struct("group", "tier").alias("item"), F.col("group").alias("name"), "digest")
    upper = _tiers(_placed(groups, "all", ["name"]).withColumnRenamed("all", "group"))
    top = _ends(upper).select("group", "tier", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    ends = _proofs(upper, top, ["root"]).select("item.group", "item.tier", "path", F.col("digest").alias("subroot"), "root")

    found = _proofs(tiers, ends, ["subroot", "root"])
    return found.select(*[F.col("item")[f"c{k}"].alias(c) for k, c in enumerate(leaves.columns)], "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf has with the digests of a path beside it: the manifest's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda own, x: F.sha2(F.concat(x["left"], own, x["right"]), 256))


def beside(path: Column) -> Column:
    """One digest of all digests in a path."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)
