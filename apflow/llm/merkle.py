"""A Merkle tree over a dataset: one root digest that every row can be proved against.

Rows are leaves, in the order of their id within a group.  While several nodes
of a group remain, every ``FAN`` consecutive ones become the digest of their
digests.  What remains is the group's subroot, and in the same way the subroots, in the
order of their groups, become the root.

``build`` stores the levels as rows that link each node to its parent and hold
the digests beside it.  ``prove`` is a recursive query over these rows: it
ascends from every leaf to the root, appends the siblings it meets, and folds
the digest that is to be proved.  The leaves of one run have all siblings above
it in common, so they ascend in one row.

A digest is the SHA-256, in lower-case hexadecimal, of its inputs put together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apflow.session import stored

#: Consecutive nodes that become one.
FAN = 8
#: Names of the tree of subroots and of the null group's tree; other groups' trees carry the mark before the group.
ROOT_TREE, NULL_TREE, GROUP_MARK = "/", "", "="

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT node, tree, run, folded, CAST('' AS BINARY) AS above FROM {starts}
  UNION ALL
  SELECT n.parent, c.tree, c.run,
         transform(c.folded, h -> unhex(sha2(lower(hex(concat(n.before, h, n.after))), 256))),
         concat(c.above, n.before, n.after)
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT tree, run, folded, above FROM climb WHERE node = {top} LIMIT ALL
"""


def row_digest(*cols: Column) -> Column:
    """Digest of a row's values: ``-`` for null, otherwise the length in bytes, ``:`` and the value as text."""
    texts = [c.cast("string") for c in cols]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


@dataclass(frozen=True)
class Manifest:
    """A stored tree.

    ``runs`` holds the leaves by runs, ``nodes`` the parent and siblings of every
    node above them, ``subroots`` each group's subroot; ``top`` is the node of the ``root`` digest.
    An empty dataset has no root.
    """

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    top: str | None
    root: str | None


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree``, and ``size``, the tree's number of rows.

    Rows are sorted into ranges and stored, so that a row's place is its number
    in its range plus the sizes of the tree's earlier ranges.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("at", 33).alias("part")
    parts = ordered.groupBy("tree", part).agg(F.min("at").alias("least"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    up_to_here = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.sum("n").over(up_to_here) - F.col("n") - F.col("least")
    offsets = stored(parts.select("tree", "part", offset.alias("offset"), F.sum("n").over(tree).alias("size")), "merkle-offsets")
    found = ordered.withColumn("part", part).join(offsets, ["tree", "part"])
    return found.withColumn("place", F.col("at") + F.col("offset")).drop("at", "part", "offset")


def _runs(nodes: DataFrame, level: int, *cols: str) -> DataFrame:
    """Runs of up to ``FAN`` neighbours, in order, each with the node that they become at ``level``.

    A tree's only leaf stays as it is.
    """
    place = F.floor(F.col("place") / FAN).alias("place")
    run = F.array_sort(F.collect_list(F.struct("place", "hash", *cols))).alias("run")
    together = F.sha2(F.array_join("run.hash", ""), 256)
    return (
        nodes.groupBy("tree", "size", place)
        .agg(run)
        .select(
            F.concat_ws(".", F.lit(level), "place", "tree").alias("node"),
            F.when(F.col("size") == 1, F.get("run.hash", 0)).otherwise(together).alias("hash"),
            "tree", "place", F.ceil(F.col("size") / FAN).alias("size"), "run",
        )
    )


def _links(runs: DataFrame) -> DataFrame:
    """For each node of the runs its ``parent``, and the digests ``before`` and ``after`` it in its run."""
    hashes = F.col("run.hash")
    each = runs.select(F.col("node").alias("parent"), hashes.alias("hashes"), F.posexplode("run").alias("i", "child"))
    before = F.slice("hashes", F.lit(1), F.col("i"))
    after = F.slice("hashes", F.col("i") + 2, F.lit(FAN))
    return each.select(
        F.col("child.node").alias("node"),
        "parent",
        F.unhex(F.array_join(before, "")).alias("before"),
        F.unhex(F.array_join(after, "")).alias("after"),
    )


def _grow(nodes: DataFrame, level: int) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of every tree, and the links of all nodes below; ``nodes`` are at ``level``."""
    tops, links = [], []
    while True:
        tops.append(nodes.where("size = 1").select("node", "tree", "hash"))
        rest = nodes.where("size > 1")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, tops), links
        level += 1
        nodes = stored(_runs(rest, level, "node"), "merkle-level")
        links.append(_links(nodes))


def build(rows: DataFrame, id_col: str, hash_col: str, group_col: str, presented_col: str | None = None) -> Manifest:
    """The tree over ``rows``, whose digests stand in ``hash_col``.

    ``presented_col`` names the digests that ``prove`` tests, for instance those
    of a copy that may have been changed; by default the rows' own.  Null ids
    come first, rows with equal ids are ordered by digest, and null groups are
    one group, before all others.  Only the root and its node reach the driver.
    """
    group = F.col(f"`{group_col}`").cast("string")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit(GROUP_MARK), group), F.lit(NULL_TREE)).alias("tree"),
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{hash_col}`").alias("hash"),
        F.unhex(F.col(f"`{presented_col or hash_col}`")).alias("presented"),
    )
    runs = stored(_runs(_placed(leaves, "id", "hash"), 1, "id", "presented"), "merkle-leaves")
    subroots, links = _grow(runs, 1)
    subroots = stored(subroots, "merkle-subroots")
    below_root = _placed(subroots.select(F.lit(ROOT_TREE).alias("tree"), F.col("tree").alias("group"), "node", "hash"), "group")
    tops, root_links = _grow(below_root, 0)
    root = tops.first()
    none = rows.sparkSession.createDataFrame([], "node string, parent string, before binary, after binary")
    nodes = stored(reduce(DataFrame.unionByName, links + root_links, none), "merkle-nodes")
    return Manifest(runs, nodes, subroots, root.node if root else None, root.hash if root else None)


def prove(manifest: Manifest, id_col: str = "doc_id") -> DataFrame:
    """One row for each leaf: its id, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    ``proof`` holds the digests of all siblings from the leaf up to the root,
    from left to right on each level.  ``folded_root`` is the root that follows from the
    presented digest and the siblings; the row is verified if that is the root.
    """
    run, hashes = F.col("run"), F.col("run.hash")
    only_leaf = (F.col("size") == 1) & (F.size(run) == 1)

    def parent_if(leaf: Column, at: Column) -> Column:
        own = F.transform(hashes, lambda h, i: F.when(i == at, F.lower(F.hex(leaf["presented"]))).otherwise(h))
        return F.when(only_leaf, leaf["presented"]).otherwise(F.unhex(F.sha2(F.array_join(own, ""), 256)))

    starts = manifest.runs.select("node", "tree", "run", F.transform(run, parent_if).alias("folded"))
    spark = manifest.runs.sparkSession
    climbed = spark.sql(CLIMB_SQL, starts=starts, nodes=manifest.nodes, top=manifest.top or "")
    each = climbed.select("tree", hashes.alias("hashes"), "folded", "above", F.posexplode("run").alias("at", "leaf"))
    siblings = F.array_join(F.filter("hashes", lambda h, i: i != F.col("at")), "")
    found = each.join(manifest.subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    return found.select(
        F.col("leaf.id").alias(id_col),
        F.col("leaf.hash").alias("leaf"),
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.concat(siblings, F.lower(F.hex("above"))).alias("proof"),
        F.lower(F.hex(F.get("folded", F.col("at")))).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
