"""A Merkle manifest of a corpus: one digest for all of it, and a proof for each document.

Documents of a group (such as a source) are the leaves of a tree whose nodes are digests of up to three
children; the groups' roots are the leaves of a last tree. Only every sixth level is stored. Proofs
regenerate the levels between from the stored nodes below them, subtree by subtree, and drop them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statsync.session import new_work_dir

#: Children of a node, levels from one stored level to the next, and the stored nodes of a subtree between them.
FANOUT, STRIDE = 3, 6
SUBTREE = FANOUT ** STRIDE


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of some values. Each has its length before it, so no two rows of values look alike; null is "-"."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path; another root than the corpus has shows a change."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, leaf first."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: digest(F.array_join(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT)), "")))


def _levels(block: Column, nodes: Column, finish) -> Column:
    """``finish`` applied to the levels over the nodes of a subtree, the nodes themselves first.

    A subtree that isn't full and comes first is its whole tree, which ends at its root.
    """
    whole = sum((F.size(nodes) > FANOUT ** level).cast("int") for level in range(STRIDE))
    steps = F.array_repeat(F.lit(0), F.when(block > 0, STRIDE).otherwise(whole))
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))), finish)


def _path(levels: Column, place: Column) -> Column:
    """What stands left and right of a node, and of each node above it, among the children of its parent."""
    def step(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FANOUT), height)).cast("int")
        left = at % FANOUT
        return F.struct(F.array_join(F.slice(level, at - left + 1, left), "").alias("left"),
                        F.array_join(F.slice(level, at + 2, FANOUT - 1 - left), "").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _subtrees(nodes: DataFrame) -> DataFrame:
    rows = F.sort_array(F.collect_list(F.struct("place", "node", "item")))
    return nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block")).agg(rows.alias("rows"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the position of each row in its tree. Sorted slices are counted, so no tree has to fit a task."""
    spark = rows.sparkSession
    path = new_work_dir(spark, "slices")
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("slice", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select("tree", "slice", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("shift"))
    return rows.join(runs, ["tree", "slice"]).withColumn("place", F.col("at") - F.col("shift"))


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Write the stored levels of all trees as ``path``/level=0, 1 and so on; return the last, with one node for each tree."""
    spark, level = leaves.sparkSession, 0
    nodes = leaves.select("tree", "place", "node", "item")
    while True:
        nodes.write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
        if nodes.where("place > 0").isEmpty():
            return nodes
        below = F.transform("rows", lambda row: row["node"])
        top = _levels(F.col("block"), below, lambda levels: F.element_at(F.element_at(levels, -1), 1))
        nodes = _subtrees(nodes).select("tree", F.col("block").alias("place"), top.alias("node"), F.lit(None).cast(nodes.schema["item"].dataType).alias("item"))
        level += 1


def _prove(spark: SparkSession, path: str, roots: DataFrame) -> DataFrame:
    """Each leaf's ``item``, ``node`` and path; ``roots`` has (tree, root, path) of every tree's root."""
    top = spark.read.parquet(path).agg(F.max("level")).first()[0] or 0
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for level in range(top, -1, -1):
        below = F.transform("rows", lambda row: row["node"])
        proved = _levels(F.col("block"), below, lambda levels: F.transform(
            "rows", lambda row, place: F.struct(row["place"].alias("place"), row["node"].alias("node"), row["item"].alias("item"), _path(levels, place).alias("own"))))
        subtrees = _subtrees(spark.read.parquet(f"{path}/level={level}"))
        above = (subtrees.join(above.select("tree", F.col("place").alias("block"), "root", F.col("path").alias("up")), ["tree", "block"])
                 .select("tree", "root", "up", F.inline(proved)).withColumn("path", F.concat("own", "up")).drop("own", "up"))
    return above


def write_manifest(docs: DataFrame, path: str, columns: list[str], key: str = "doc_id", group: str = "source", carry: tuple[str, ...] = ()) -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    ``columns`` are what a leaf vouches for. Leaves of a group ascend by ``key``, null first, and groups by name, null first.
    Repeated rows are leaves of their own; those of one key ascend by digest. Columns named in ``carry`` are
    stored beside the leaves. An empty table gives a manifest without a root.
    """
    name = F.col(group).cast("string")
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(key).alias("key"),
                         leaf_digest(*columns).alias("node"), F.struct(F.col(key).alias("key"), name.alias("group"), *carry).alias("item"))
    roots = _grow(_numbered(leaves, "key", "node"), f"{path}/groups")
    _grow(_numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "node"), "item"), f"{path}/root")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """The proof of every document of a manifest.

    Columns: key, group, what was carried, leaf, subroot (of the group), root, and path. The path has the
    siblings of the leaf and of each node above it, split into those on the left and those on the right.
    """
    top = spark.read.parquet(f"{path}/root")
    top = top.where(F.col("level") == (top.agg(F.max("level")).first()[0] or 0))
    steps = F.array().cast("array<struct<left:string,right:string>>")
    groups = _prove(spark, f"{path}/root", top.select("tree", F.col("node").alias("root"), steps.alias("path")))
    found = _prove(spark, f"{path}/groups", groups.select(F.col("item").alias("tree"), F.struct("root", F.col("node").alias("subroot")).alias("root"), "path"))
    return found.select("item.*", F.col("node").alias("leaf"), "root.subroot", "root.root", "path")
