"""A Merkle manifest of a table: one root digest that stands for every record.

The digest of a node is the SHA-256 of its up to sixteen children's digests.
Every group of records (a source, say) has a tree of its own, and a tree over the
groups' roots gives the root of the table.

Trees are stored in blocks: subtrees of two levels below their root, aligned to
256 leaves. Inside a block the nodes stand in van Emde Boas order: the upper half of
the levels first, then every subtree below it, each laid out by the same rule.
``address`` works out where a node stands, both when a block is built and when
the siblings of a record are read. Block roots are the leaves of further blocks,
until one block holds the top. So a record's proof is read from one block for every
two levels, however many records there are, and no group passes through one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import staged

FANOUT = 16
HEIGHT = 2
BLOCK = FANOUT**HEIGHT
PATH = "array<struct<left:string,right:string>>"


def _div(number, by: int):
    return number // by if isinstance(number, int) else F.floor(number / by)


def address(depth: int, index, levels: int):
    """Where node ``index`` of a ``depth`` stands in a tree of so many ``levels``; both count from 0 at the root."""
    if levels == 1:
        return index * 0
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    size = lambda n: (FANOUT**n - 1) // (FANOUT - 1)
    width = FANOUT ** (depth - top)
    return size(top) + _div(index, width) * size(levels - top) + address(depth - top, index % width, levels - top)


def digest(parts: Column) -> Column:
    """The digest of an array of digests."""
    return F.sha2(F.array_join(parts, ""), 256)


def record_digest(fields: Sequence[Column]) -> Column:
    """The digest of a record: each field as its length in bytes, a colon and its text; a null as ``-``."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``position`` in the group by ``key`` and digest, and the group's size ``n``.

    Rows are dealt out by range, so a large group is numbered in many tasks; of
    its parts only the sizes are added up. A running number splits repeated rows.
    """
    order = ["group", "key", "digest", F.monotonically_increasing_id()]
    laid = staged(
        nodes.repartitionByRange(*order).sortWithinPartitions("group", "key", "digest")
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "ordered_nodes")
    of_group = Window.partitionBy("group")
    parts = laid.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "group", "part", F.sum("rows").over(of_group).alias("n"),
        (F.sum("rows").over(of_group.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return laid.join(parts, ["group", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _laid_out(levels: list[Column]) -> Column:
    """The nodes of all ``levels``, from the root down, in the order of their addresses."""

    def placed(depth: int) -> Column:
        return F.transform(levels[depth], lambda d, i: F.struct(
            address(depth, i, len(levels)).cast("int").alias("at"), d.alias("digest")))

    return F.transform(F.array_sort(F.concat(*map(placed, range(len(levels))))), lambda x: x["digest"])


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block: its ``members`` (key and digest found) and its ``tree`` with the ``root``."""
    held = F.array_sort(F.collect_list(F.struct("position", "digest", "key", "found")))
    parents = lambda level: F.transform(
        F.sequence(F.lit(0), _div(F.size(level) - 1, FANOUT).cast("int")), lambda i: digest(F.slice(level, i * FANOUT + 1, FANOUT)))
    rows = nodes.groupBy("group", "n", _div(F.col("position"), BLOCK).alias("block")).agg(held.alias("held")).select(
        "group", "n", "block", F.transform("held", lambda x: F.struct(x["key"], x["found"])).alias("members"),
        F.transform("held", lambda x: x["digest"]).alias("level0"),
        F.when(F.col("n") <= 1, 0).when(F.col("n") <= FANOUT, 1).otherwise(HEIGHT).alias("height"))
    for k in range(HEIGHT):
        rows = rows.withColumn(f"level{k + 1}", F.when(F.col("height") > k, parents(F.col(f"level{k}"))))
    tree = F.col("level0")
    for k in range(1, HEIGHT + 1):
        tree = F.when(F.col("height") == k, _laid_out([F.col(f"level{i}") for i in range(k, -1, -1)])).otherwise(tree)
    return rows.select("group", "n", "block", "height", "members", tree.alias("tree")).withColumn("root", F.col("tree")[0])


def _trees(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every group's tree, the lowest first."""
    nodes, stages = staged(_numbered(nodes), "numbered_nodes"), []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        stages.append(staged(_blocks(nodes), "tree_blocks"))
        if most <= BLOCK:
            return stages
        most = -(-most // BLOCK)
        nodes = stages[-1].where(F.col("n") > BLOCK).select(
            "group", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("position"), F.col("root").alias("digest"),
            F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("found"))


def _siblings(i: Column, height: int) -> Column:
    """What stands left and right of member ``i`` and of its ancestors in a block of this height, from below."""

    def run(depth: int, first: Column, count: Column) -> Column:
        return F.transform(
            F.sequence(first, F.least(first + FANOUT, count) - 1),
            lambda x: F.get("tree", address(depth, x, height + 1).cast("int")))

    steps, count, node = [], F.size("members"), i
    for depth in range(height, 0, -1):
        own, nodes = node % FANOUT, run(depth, node - node % FANOUT, count)
        steps.append(F.struct(
            F.array_join(F.slice(nodes, F.lit(1), own), "").alias("left"),
            F.array_join(F.slice(nodes, own + 2, F.lit(FANOUT)), "").alias("right")))
        node, count = _div(node, FANOUT).cast("int"), F.ceil(count / FANOUT).cast("int")
    return F.array(*steps).cast(PATH)


def _proofs(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf of the trees in ``stages`` with its ``path`` to the root. ``tops``: what each group's root has above it."""
    above = None
    for blocks in reversed(stages):
        highest = blocks.where(F.col("n") <= BLOCK).select("group", "block").join(tops, "group")
        above = highest if above is None else above.unionByName(highest)

        def leaf(member: Column, i: Column) -> Column:
            own = F.when(F.col("height") == 0, F.array().cast(PATH))
            at = F.when(F.col("height") == 0, i)
            for height in range(1, HEIGHT + 1):
                own = own.when(F.col("height") == height, _siblings(i, height))
                at = at.when(F.col("height") == height, address(height, i, height + 1).cast("int"))
            return F.struct(
                (F.col("block") * BLOCK + i).alias("position"), F.get("tree", at).alias("digest"),
                member["key"].alias("key"), member["found"].alias("found"), F.concat(own, "path").alias("path"))

        found = blocks.join(above, ["group", "block"]).select("group", "subroot", "top", F.inline(F.transform("members", leaf)))
        if blocks is stages[0]:
            return found
        above = staged(found.select("group", F.col("position").alias("block"), "path", "subroot", "top"), "paths")


def prove_records(
    records: DataFrame, key: str = "doc_id", group: str = "source",
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), found: Mapping[str, str] | None = None,
) -> DataFrame:
    """The manifest's digests and a checked proof for every record.

    A record's leaf is the digest of its ``fields``. Leaves ascend by ``key`` within
    their ``group``; groups ascend as UTF-8 bytes, the null group first. Every
    sixteen consecutive nodes (at the end fewer, even one) have a parent, until one
    is left.

    ``found`` names columns that hold a field as a later copy of the table has it.
    The root is then worked out again from the copy's leaf and the siblings stored,
    so a changed record is told from an intact one without reading any other.

    Returns ``key``, ``leaf``, ``subroot`` (the group's), ``root``, ``proof``
    (siblings left and right on every level, from the leaf up), ``folded_root`` and
    ``verified``. Repeated rows are leaves of their own; null keys come first in
    their group. An empty table has no rows and no root.
    """
    later = [F.col((found or {}).get(f, f)) for f in fields]
    changed = F.lit(False)
    for field, now in zip(fields, later, strict=True):
        changed = changed | ~F.col(field).eqNullSafe(now)
    leaves = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"), F.col(key).alias("key"),
        record_digest([F.col(f) for f in fields]).alias("digest"),
        F.when(changed, record_digest(later)).alias("found"))
    stages = _trees(staged(leaves, "leaves"))
    roots = stages[0].where(F.col("n") <= BLOCK).select("group", "root")
    for blocks in stages[1:]:
        roots = roots.unionByName(blocks.where(F.col("n") <= BLOCK).select("group", "root"))
    upper = _trees(roots.select(
        F.lit("").alias("group"), F.col("group").alias("key"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("found")))
    summit = upper[-1].select("group", F.array().cast(PATH).alias("path"), F.col("root").alias("subroot"), F.col("root").alias("top"))
    tops = staged(_proofs(upper, summit).select(
        F.col("key").alias("group"), "path", F.col("digest").alias("subroot"), "top"), "group_paths")
    folded = F.aggregate(
        "path", F.coalesce("found", "digest"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    return _proofs(stages, tops).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.col("top").alias("root"),
        F.col("path").alias("proof"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings, from the leaf's up to the root's, left to right."""
    return digest(F.transform(proof, lambda step: F.concat(step["left"], step["right"])))
