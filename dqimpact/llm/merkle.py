"""A dataset manifest: Merkle trees over the rows of each group, joined under one root.

Every row is a leaf. A group's leaves stand in key order; neighbours are hashed in pairs, level by level,
and a node without a neighbour is hashed alone, until one node is left, the group's root. The groups'
roots make the leaves of the last tree. Anyone who holds the root can check a single row with the
siblings on its way up.

No task sees a whole tree. Leaves are numbered over range partitions and cut into blocks of
``2**BLOCK_LEVELS``. To prove all its leaves at once, a block works out which nodes outside of it are
missing (an octopus multiproof), fetches each of these once, derives what its leaves share, and then
spells out the proof of every leaf.

NULL is a value of its own in leaves, keys and groups and comes first. Rows with equal keys are ordered by
their digests. An empty table has no root.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import zip_longest

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dqimpact.session import new_output_dir

BLOCK_LEVELS = 12


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each with its length in bytes; NULL is written as ``-``."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [sha256((a + b).encode()).hexdigest() for a, b in zip_longest(nodes[::2], nodes[1::2], fillvalue="")]


def missing_nodes(places: set[int], size: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that prove the leaves at ``places`` of a tree of ``size`` leaves."""
    missing, level = [], 0
    while size > 1:
        missing += [(level, k ^ 1) for k in sorted(places) if k ^ 1 not in places and k ^ 1 < size]
        places = {k >> 1 for k in places}
        size, level = (size + 1) // 2, level + 1
    return missing


def expand_proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> dict[int, tuple[list, list]]:
    """The siblings before and after each leaf's path, from the bottom up; an empty text where there is none."""
    proofs: dict[int, tuple[list, list]] = {k: ([], []) for k in leaves}
    level, nodes = 0, dict(leaves)
    while size > 1:
        nodes |= {k: node for (at, k), node in fetched.items() if at == level}
        for leaf, (before, after) in proofs.items():
            k = leaf >> level
            before.append(nodes[k - 1] if k % 2 else "")
            after.append("" if k % 2 else nodes.get(k + 1, ""))
        nodes = {k: sha256((nodes[2 * k] + nodes.get(2 * k + 1, "")).encode()).hexdigest() for k in {n >> 1 for n in nodes}}
        size, level = (size + 1) // 2, level + 1
    return proofs


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` in their group and the group's ``size``, written to the shared folder.

    A group may span any number of range partitions.
    """
    spark, path = rows.sparkSession, new_output_dir(rows.sparkSession, "manifest-leaves")
    keys = [F.asc_nulls_first(c) for c in (group, *order)]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    numbers = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ranged.select("*", *numbers).write.parquet(path)
    saved = spark.read.parquet(path)
    shares = saved.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "*", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size")
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in"))
    place = F.col("_row") - F.col("_first") + F.col("_before")
    return saved.join(shares, same).select(*rows.columns, place.alias("place"), "size")


def _grow(leaves: DataFrame, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """Roots of all trees (``tree``, ``node``), and the nodes from the blocks' tops upwards.

    ``leaves`` have ``tree``, ``place``, ``size`` and ``node``. Each turn climbs ``block_levels`` levels in
    all blocks at once, so a few turns do for any table.
    """
    spark, folder = leaves.sparkSession, new_output_dir(leaves.sparkSession, "manifest-nodes")

    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, level, size, first = (int(rows[c].iloc[0]) for c in ("tree", "level", "size", "place"))
        nodes = rows["node"].tolist()
        out = [] if size > 1 else [(tree, level, first, 1, nodes[0])]
        for _ in range(block_levels):
            if size == 1:
                break
            nodes, first, size, level = _parents(nodes), first >> 1, (size + 1) // 2, level + 1
            if level >= block_levels or size == 1:
                out += [(tree, level, first + k, size, node) for k, node in enumerate(nodes)]
        return pd.DataFrame(out, columns=["tree", "level", "place", "size", "node"])

    below, turn = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "node"), 0
    while not turn or not below.isEmpty():
        blocks = below.groupBy("tree", F.shiftright("place", block_levels))
        grown = blocks.applyInPandas(climb, "tree bigint, level int, place bigint, size bigint, node string")
        grown.write.parquet(f"{folder}/{turn}")
        turn += 1
        below = spark.read.parquet(f"{folder}/{turn - 1}").where(f"level = {turn * block_levels} AND size > 1")
    nodes = spark.read.parquet(*[f"{folder}/{k}" for k in range(turn)])
    return nodes.where("size = 1").select("tree", "node"), nodes.select("tree", "level", "place", "node")


def _prove(leaves: DataFrame, nodes: DataFrame, block_levels: int) -> DataFrame:
    """``leaves`` with ``before`` and ``after``: the siblings on both sides of the way up."""
    block = F.shiftright("place", block_levels).alias("block")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        asked = missing_nodes(set(rows["place"].tolist()), int(rows["size"].iloc[0]))
        return pd.DataFrame(asked, columns=["level", "place"]).assign(
            tree=rows["tree"].iloc[0], block=int(rows["place"].iloc[0]) >> block_levels
        )

    def spell(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        level, place, node = (fetched.column(c).to_pylist() for c in ("level", "place", "node"))
        places, size = rows.column("place").to_pylist(), rows.column("size")[0].as_py()
        proofs = expand_proofs(dict(zip(places, rows.column("node").to_pylist())), dict(zip(zip(level, place), node)), size)
        for side, name in enumerate(("before", "after")):
            rows = rows.append_column(name, pa.array([proofs[k][side] for k in places], pa.list_(pa.string())))
        return rows

    # a tree of one block misses nothing
    asked = leaves.where(F.col("size") > 2**block_levels).select("tree", "place", "size").groupBy("tree", block)
    asked = asked.applyInPandas(ask, "level int, place bigint, tree bigint, block bigint")
    fetched = asked.join(nodes, ["tree", "level", "place"])
    sides = [StructField(side, ArrayType(StringType())) for side in ("before", "after")]
    schema = StructType([*leaves.schema.fields, *sides])
    return leaves.groupBy("tree", block).cogroup(fetched.groupBy("tree", "block")).applyInArrow(spell, schema)


def prove_rows(
    rows: DataFrame, leaf: str, group: str, key: str, keep: tuple[str, ...] = (), block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``key``, ``keep``, ``leaf``, the group's ``subroot``, the ``root`` of all, and the proof of every row.

    ``leaf`` names the column of the rows' digests. The proof are the arrays ``before`` and ``after``, with a
    text for each level: the sibling on that side, or an empty one.
    """
    passed = [F.col(f"`{c}`").alias(f"_{n}") for n, c in enumerate((key, *keep))]
    own = rows.select(F.col(f"`{leaf}`").alias("node"), F.col(f"`{group}`").alias("of"), *passed)
    numbered = _numbered(own, "of", ["_0", "node"])
    groups = _numbered(numbered.select("of").distinct().withColumn("all", F.lit(0)), "all", ["of"])
    groups = groups.select(F.col("of").alias("same"), F.col("place").alias("tree"), F.col("size").alias("n_groups"))
    leaves = numbered.join(groups, F.col("of").eqNullSafe(F.col("same"))).drop("of", "same", "n_groups")
    subroots, nodes = _grow(leaves, block_levels)
    tops = groups.join(subroots, "tree").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.col("n_groups").alias("size"), "node"
    )
    root, top_nodes = _grow(tops, block_levels)
    above = _prove(tops, top_nodes, block_levels).join(root.withColumnRenamed("node", "root"), "tree").select(
        F.col("place").alias("tree"), F.col("node").alias("subroot"), "root",
        F.col("before").alias("_before"), F.col("after").alias("_after"),
    )
    return _prove(leaves, nodes, block_levels).join(above, "tree").select(
        *[F.col(f"_{n}").alias(c) for n, c in enumerate((key, *keep))],
        F.col("node").alias("leaf"), "subroot", "root",
        F.concat("before", "_before").alias("before"), F.concat("after", "_after").alias("after"),
    )


def proof_text(before: str = "before", after: str = "after") -> Column:
    """All siblings of a proof in order, as one text."""
    return F.array_join(F.zip_with(before, after, lambda a, b: F.concat(a, b)), "")


def folded_root(leaf: Column, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and the siblings of a proof lead to."""
    return F.aggregate(
        F.zip_with(before, after, lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        leaf,
        lambda node, sibling: F.sha2(F.concat(sibling["a"], node, sibling["b"]), 256),
    )
