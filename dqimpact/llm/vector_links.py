"""Group vectors that point in nearly the same direction.

Vectors are projected on many lines, and every line is a sorted list. A vector stands on a list only where
it lies far out: the lines are the sums of two of many random directions, and it goes on those made of the
directions on which it reaches furthest. Few others are there, so the window around it holds mostly its near
neighbours. How often two vectors meet in a window is counted over all lists. The count that decides which
pairs are looked at is measured on random pairs that are just similar enough: ``RECALL`` of them reach it.

Pairs found so make groups, and within a group all vectors are compared exactly, in blocks. So a large
group of near copies never turns into rows of pairs: an overfull list only says that its vectors belong to
one group, and of the comparisons only counts and smallest members are kept.

A vector that is NULL, zero, or has a NULL or non-finite component links with nothing. Equal vectors are
handled as one and count as links of each other, also where their keys are equal or NULL. Vectors are told
apart by 64-bit hashes. All must have the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.components import connected_components
from dqimpact.session import new_output_dir

RECALL = 0.98
FURTHEST = 10
LISTED = 50
BLOCK_ROWS = 2_000

_PAIRS = np.array([*combinations(range(FURTHEST), 2)])


@lru_cache(maxsize=4)
def _directions(number: int, length: int) -> np.ndarray:
    drawn = np.random.default_rng(number).normal(size=(length, number))
    return drawn / np.linalg.norm(drawn, axis=0)


def places_on_lists(vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists of each unit vector and where it stands on them, for ``number`` random directions."""
    lists, at = [], []
    for part in np.array_split(vectors, len(vectors) * number // 4_000_000 + 1):
        reach = part @ _directions(number, vectors.shape[1])
        furthest = np.sort(np.argpartition(-np.abs(reach), FURTHEST - 1, 1)[:, :FURTHEST], 1)
        reach = np.take_along_axis(reach, furthest, 1)
        signed = 2 * furthest + (reach > 0)
        lists.append(signed[:, _PAIRS[:, 0]] * 2 * number + signed[:, _PAIRS[:, 1]])
        at.append((np.abs(reach)[:, _PAIRS[:, 0]] + np.abs(reach)[:, _PAIRS[:, 1]]) / np.sqrt(2))
    return np.concatenate(lists), np.concatenate(at)


def window(cosine: float, length: int) -> float:
    """How far apart two vectors may stand on a list: three standard deviations of their difference."""
    return 3 * np.sqrt((2 - 2 * cosine) / length)


def needed_meetings(number: int, length: int, cosine: float, recall: float = RECALL) -> int:
    """How often at least ``recall`` of the random pairs with exactly this cosine meet."""
    draw = np.random.default_rng(0)
    a, b = draw.normal(size=(2, 4_000, length))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b *= np.sqrt(1 - cosine**2) / np.linalg.norm(b, axis=1)[:, None]
    (lists, at), (others, there) = places_on_lists(a, number), places_on_lists(cosine * a + b, number)
    near = np.abs(at[:, :, None] - there[:, None]) <= window(cosine, length)
    meetings = ((lists[:, :, None] == others[:, None]) & near).sum((1, 2))
    return max(1, int(np.quantile(meetings, 1 - recall, method="lower")))


def _stacked(vectors: pd.Series) -> np.ndarray:
    """Unit vectors; dividing by the largest component first keeps squares finite."""
    stacked = np.stack(vectors.to_numpy()).astype("f8")
    stacked /= np.abs(stacked).max(1)[:, None]
    return stacked / np.linalg.norm(stacked, axis=1)[:, None]


def _candidate_groups(units: DataFrame, cosine: float, folder: str) -> DataFrame:
    """``node`` and ``component`` of vectors that may be similar to others."""
    spark, size = units.sparkSession, units.count()
    length = len(units.first()["vector"]) if size else 2
    number = 2 ** int(np.ceil(np.log2(max(4 * np.sqrt(size), 64))))  # lists keep their length as tables grow
    needed, wide = needed_meetings(number, length, cosine), float(window(cosine, length))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lists, at = places_on_lists(_stacked(batch["vector"]), number)
                nodes = np.repeat(batch["node"].to_numpy(), len(_PAIRS))
                yield pd.DataFrame({"list": lists.ravel(), "at": at.ravel(), "node": nodes})

    units.mapInPandas(project, "list bigint, at double, node bigint").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    lists = places.groupBy("list").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1")
    lists.write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    short = places.join(lists.where(F.col("n") <= LISTED).select("list"), "list")
    other = short.select("list", F.col("node").alias("other"), F.col("at").alias("there"))
    met = short.join(other, "list").where((F.col("node") < F.col("other")) & (F.abs(F.col("at") - F.col("there")) <= wide))
    pairs = met.groupBy("node", "other").count().where(F.col("count") >= needed).select("node", "other")
    overfull = places.join(lists.where(F.col("n") > LISTED), "list").select("node", "first").distinct()
    return connected_components(pairs.union(overfull).toDF("a", "b"))


def _linked(rows: pd.DataFrame, cosine: float) -> list[tuple[int, int, int]]:
    """Node, number of links and smallest node reachable, for the rows of one group that have links.

    Rows of two blocks are compared with each other, those of a single block among themselves.
    """
    nodes, copies, vectors = rows["node"].to_numpy(), rows["copies"].to_numpy(), np.stack(rows["vector"].to_numpy())
    side = rows["own"].to_numpy() == rows["own"].iloc[0]
    a = np.flatnonzero(side)
    b = a if side.all() else np.flatnonzero(~side)
    close = vectors[a] @ vectors[b].T >= cosine
    if b is a:
        np.fill_diagonal(close, False)
    links, least = np.zeros(len(rows), "i8"), nodes.copy()
    links[a] = close @ copies[b]
    if b is not a:
        links[b] = copies[a] @ close
    most = np.iinfo("i8").max
    while True:
        before = least.copy()
        least[a] = np.minimum(least[a], np.where(close, least[b], most).min(1))
        least[b] = np.minimum(least[b], np.where(close.T, least[a], most).min(1))
        if (least == before).all():
            return [*zip(nodes[links > 0].tolist(), links[links > 0].tolist(), least[links > 0].tolist())]


def _compare_groups(units: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``links`` and ``least`` from every block or pair of blocks in which a vector has links."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    own, blocks = F.pmod(F.xxhash64("node"), F.col("blocks")), F.ceil(F.col("size") / BLOCK_ROWS)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.least(F.col("own"), other) * F.col("blocks") + F.greatest(F.col("own"), other),
    )
    members = groups.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", own)
    members = members.withColumn("pair", F.explode(pairs)).join(units, "node")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(parts: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(parts)
            return pd.DataFrame(_linked(rows.assign(vector=[*_stacked(rows["vector"])]), cosine), columns=["node", "links", "least"])

        last, parts = None, []
        for batch in batches:
            for key, rows in batch.groupby(["component", "pair"], sort=False):
                if key != last and parts:
                    yield found(parts)
                    parts = []
                last = key
                parts.append(rows)
        if parts:
            yield found(parts)

    dealt = members.repartition("component", "pair").sortWithinPartitions("component", "pair")
    columns = dealt.select("component", "pair", "own", "node", "copies", "vector")
    return columns.mapInPandas(compare, "node bigint, links bigint, least bigint")


def _is_valid(vector: str) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(rows: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` (the smallest key reachable by links) and ``kept`` of every row.

    ``kept`` marks the row that stays when only one of each component is wanted.
    """
    spark, folder = rows.sparkSession, new_output_dir(rows.sparkSession, "vector-links")
    own = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    own = own.withColumn("node", F.when(_is_valid("vector"), F.xxhash64("vector")))
    units = own.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("least_key"), F.any_value("vector").alias("vector")
    )
    units.write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    groups = _candidate_groups(units.select("node", "vector"), cosine, folder)
    _compare_groups(units.select("node", "copies", "vector"), groups, cosine).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = units.select("node", "copies", "least_key").join(components, "node", "left").join(counts, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least_key").alias("component_id"))
    known = known.join(least, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component_id = F.coalesce("component_id", "key")
    return own.select("key", "node").join(known, "node", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("key"), F.lit(False)).alias("kept"),
    )
