"""Find and remove long byte strings that occur more than once in a corpus.

Equal stretches of ``min_bytes`` pick equal anchors: the place with the smallest hash of the next few
bytes. So every repeat shows up among the surroundings of one anchor. Spark brings these together and
sorts them by what follows the anchor, which makes a suffix array with one suffix per occurrence. A scan
with a stack finds its common-prefix intervals, the groups that share a string to the right. In each, the
text to the left is compared: where it differs, the repeat is maximal and the shared string ends. This
gives how far each occurrence is repeated to both sides, counting all occurrences, not only neighbours.

Surroundings that are equal throughout, as in copied documents, are handled once. NULL texts count as
empty. Rows with a NULL key are left out; rows with equal keys must not differ in their texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.row_columns import with_computed
from dqimpact.llm.worker_memory import releasing
from dqimpact.session import new_output_dir

MIN_BYTES = 400
ANCHOR_BYTES = 32
GROUP_ROWS = 20_000
MAX_LISTED = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, "u8")


class _Powers:
    """Powers of the hash base and of its inverse, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, "u8")

    def grow(self, size: int) -> None:
        if len(self.up) < size:
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            steps = np.full(2 * size, _BASE), np.full(2 * size, inverse)
            for step in steps:
                step[0] = 1
            self.up, self.down = (np.multiply.accumulate(step) for step in steps)


_powers = _Powers()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(total: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of byte strings from the running sums of their text."""
    return _mix((total[end] - total[start]) * _powers.down[start])


def find_anchors(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors of a text, their hashes, and the hashes of their surroundings."""
    size, window = len(data), min_bytes - ANCHOR_BYTES + 1
    if size < min_bytes:
        return np.zeros(0, "i8"), np.zeros(0, "u8"), np.zeros(0, "u8")
    _powers.grow(size + 1)
    total = np.zeros(size + 1, "u8")
    np.cumsum(_BYTES[np.frombuffer(data, "u1")] * _powers.up[:size], out=total[1:])
    grams = _hashes(total, slice(0, size - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, size + 1))
    # smallest hash of each window, from running minima to both sides of block borders
    blocks = -(-len(grams) // window)
    padded = np.full(blocks * window, np.iinfo("u8").max, "u8")
    padded[: len(grams)] = grams
    padded = padded.reshape(blocks, window)
    ahead = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, 1).ravel()
    n = len(grams) - window + 1
    least = np.minimum(ahead[:n], behind[window - 1 : window - 1 + n])
    # a place is an anchor if a window that holds it has no smaller and no equal earlier hash
    order = np.flatnonzero(np.isin(grams, np.unique(least)))
    at = order[np.searchsorted(order, np.arange(n))] if len(order) else order
    while len(late := np.flatnonzero(grams[at] != least)):
        at[late] = order[np.searchsorted(order, at[late] + 1)]
    at = np.unique(at)
    left = np.maximum(at - (min_bytes - ANCHOR_BYTES), 0)
    right = np.minimum(at + min_bytes, size)
    around = _mix(_hashes(total, left, right) + _mix((at - left).astype("u8") * np.uint64(4099) + (right - at).astype("u8")))
    return at, grams[at], around


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def repeat_extents(
    right: list[bytes], left: list[bytes], min_bytes: int, order: list[int] | None = None
) -> tuple[list[int], list[int]]:
    """How far before and after the anchor each occurrence is repeated; 0 and 0 if too short.

    With ``order``, only repeats of occurrences with a smaller number count.

    ``right`` is sorted. ``left`` has the bytes before the anchor in reverse. The intervals of occurrences
    with a common string to the right close from the longest string to the shortest. An occurrence is
    looked at in each of them until no other shares more to its left, or too little is left to share.
    """
    size = len(right)
    before, after, rank = [0] * size, [0] * size, [0] * size
    lefts = sorted(range(size), key=left.__getitem__)
    for k, n in enumerate(lefts):
        rank[n] = k
    left = [left[n] for n in lefts]
    shared = [0, *map(_common, left, left[1:]), 0]
    most = [max(shared[k], shared[k + 1]) for k in rank]

    def nearest(ranks: list[int], n: int) -> Iterator[int]:
        """The ranks on both sides of an occurrence that share most to its left."""
        k = bisect_left(ranks, rank[n])
        for side in (range(k - 1, -1, -1), range(k + 1, len(ranks))):
            yield from islice((ranks[i] for i in side if order is None or order[lefts[ranks[i]]] < order[n]), 1)

    def close(common: int, ranks: list[int], open_: list[int]) -> list[int]:
        """Extend the open occurrences of an interval; returns those that may extend further."""
        still = []
        for n in open_:
            if common + most[n] < min_bytes:
                continue
            near = max((_common(left[rank[n]], left[r]) for r in nearest(ranks, n)), default=-1)
            if near >= 0 and near + common >= min_bytes:
                before[n], after[n] = max(before[n], near), max(after[n], common)
            if near < most[n]:
                still.append(n)
        return still

    stack: list[tuple[int, list[int], list[int]]] = []
    ranks, open_ = [rank[0]], [0]
    for n in range(1, size + 1):
        common = _common(right[n - 1], right[n]) if n < size else -1
        while stack and stack[-1][0] > common:
            length, earlier, waiting = stack.pop()
            ranks = sorted(earlier + ranks)
            open_ = close(length, ranks, waiting + open_)
        if n == size:
            break
        if stack and stack[-1][0] == common:
            stack[-1][1].extend(ranks)
            stack[-1][2].extend(open_)
        else:
            stack.append((common, ranks, open_))
        ranks, open_ = [rank[n]], [n]
    return before, after


def _surroundings(docs: DataFrame, wanted: np.ndarray | None, min_bytes: int) -> DataFrame:
    """Bytes around the anchors whose surroundings are wanted, each once per task.

    ``wanted`` has the sorted hashes, or is None if every row lists its own, sorted, in ``need``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: set[int] = set()
        for batch in batches if wanted is None or len(wanted) else ():
            rows = []
            needs = batch["need"] if wanted is None else [wanted] * len(batch)
            for text, need in zip(batch["text"], needs):
                data = text.encode()
                at, anchors, around = find_anchors(data, min_bytes)
                names = around.view("i8")
                for n in np.flatnonzero(need[np.searchsorted(need, names) % len(need)] == names):
                    if (same := int(around[n])) not in sent:
                        sent.add(same)
                        a = int(at[n])
                        reversed_left = data[max(a - min_bytes + ANCHOR_BYTES, 0) : a][::-1]
                        rows.append((anchors[n].view("i8"), around[n].view("i8"), data[a : a + min_bytes], reversed_left))
            yield pd.DataFrame(rows, columns=["anchor", "around", "right", "left"]).astype({"anchor": "i8", "around": "i8"})

    return docs.mapInPandas(releasing(run), "anchor bigint, around bigint, right binary, left binary")


def _extents(surroundings: DataFrame, min_bytes: int) -> DataFrame:
    """``around`` with ``before`` and ``after``, from all that share the anchor and the ``block``.

    Where there are ``first_doc`` and ``first_at``, only repeats of what comes first there count.
    """
    ordered_by = [c for c in ("first_doc", "first_at") if c in surroundings.columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, rows = None, []

        def finish() -> pd.DataFrame:
            names, order = [r[0] for r in rows], None
            if ordered_by:
                order = [0] * len(rows)
                for k, n in enumerate(sorted(range(len(rows)), key=lambda n: rows[n][3:])):
                    order[n] = k
            before, after = repeat_extents([r[1] for r in rows], [r[2] for r in rows], min_bytes, order)
            return pd.DataFrame({"around": names, "before": before, "after": after}).astype("i8")

        for batch in batches:
            columns = [batch[c] for c in ("anchor", "block", "around", "right", "left", *ordered_by)]
            for anchor, block, around, *rest in zip(*columns):
                key = anchor, block
                if key != group:
                    if len(rows) > 1:
                        yield finish()
                    group, rows = key, []
                if not rows or rows[-1][0] != around:
                    rows.append((around, *rest))
        if len(rows) > 1:
            yield finish()

    ordered = surroundings.repartition("anchor", "block").sortWithinPartitions("anchor", "block", "right", "around")
    return ordered.mapInPandas(releasing(run), "around bigint, before bigint, after bigint")


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, key: str = "doc_id", text: str = "text", first_stays: bool = False
) -> DataFrame:
    """``doc``, ``start`` and ``end`` of byte ranges that lie in a repeated string.

    The ranges of a document may overlap. Together they cover exactly the repeated strings. With
    ``first_stays``, those that also start in a document with a smaller key, or earlier in the same one.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "repeats")
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text")).where("doc IS NOT NULL")
    kind = rows.schema["doc"].dataType.simpleString()

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, value in zip(batch["doc"], batch["text"]):
                data = value.encode()
                at, anchor, around = find_anchors(data, min_bytes)
                parts.append((np.full(len(at), doc), at, np.full(len(at), len(data)), anchor.view("i8"), around.view("i8")))
            columns = map(np.concatenate, zip(*parts))
            yield pd.DataFrame(dict(zip(("doc", "at", "size", "anchor", "around"), columns)))

    schema = f"doc {kind}, at int, size int, anchor bigint, around bigint"
    rows.mapInPandas(releasing(anchors), schema).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")

    kinds = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first"))
    kinds = kinds.withColumn("doc", F.col("first.doc"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds.join(several, "anchor", "left").where("n > 1 OR kinds > 1").write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")

    compared = kinds.where("kinds > 1")
    if compared.count() <= MAX_LISTED:
        wanted = np.sort(np.array([r[0] for r in compared.select("around").toLocalIterator()], "i8"))
        sent = _surroundings(rows, wanted, min_bytes)
    else:
        needs = compared.groupBy("doc").agg(F.sort_array(F.collect_set("around")).alias("need"))
        sent = _surroundings(rows.join(needs, "doc"), None, min_bytes)
    if first_stays:
        firsts = compared.select("around", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"))
        sent = sent.join(firsts, "around")
    # the surroundings of a very common anchor are compared block with block
    hot = compared.where(F.col("kinds") > GROUP_ROWS).select("anchor", F.ceil(F.col("kinds") / GROUP_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("around"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    dealt = sent.join(F.broadcast(hot.distinct()), "anchor", "left").withColumn(
        "block", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("bigint"))))
    )
    extents = _extents(dealt, min_bytes).where("after > 0")
    extents = extents.groupBy("around").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    reach = kinds.select("around", "n", "first").join(extents, "around", "left")
    whole = F.col("n") > 1
    if first_stays:
        whole &= F.struct("doc", "at") != F.col("first")
    before, after = (F.when(whole, min_bytes).otherwise(F.col(side)) for side in ("before", "after"))
    met = found.join(reach, "around").withColumns({"before": before, "after": after}).where("after > 0")
    start = F.greatest(F.col("at") - F.least("before", F.lit(min_bytes - ANCHOR_BYTES)), F.lit(0))
    end = F.least(F.col("at") + F.col("after"), F.col("size"))
    ranges = met.select("doc", start.alias("start"), end.alias("end"))
    return ranges.where(F.col("end") - F.col("start") >= min_bytes)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    key: str = "doc_id",
    text: str = "text",
    first_stays: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left), ``n_bytes`` before, ``n_removed`` and ``n_spans``.

    With ``first_stays``, a repeated string is left where it occurs first. With ``as_text``, ``kept`` is a string,
    without characters that were cut in two.
    """

    def compute(texts: list, all_ranges: list) -> list[list]:
        out = []
        for value, ranges in zip(texts, all_ranges):
            data = (value or "").encode()
            kept, spans, done = [], 0, -1
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if start > done:
                    kept.append(data[max(done, 0) : start])
                    spans += 1
                done = max(done, end)
            kept.append(data[max(done, 0) :])
            left = b"".join(kept)
            out.append((left.decode(errors="ignore") if as_text else left, len(data), len(data) - len(left), spans))
        return [*map(list, zip(*out))] or [[]] * 4

    ranges = (
        find_repeats(docs, min_bytes, key, text, first_stays)
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set(F.struct("start", "end")).alias("_ranges"))
    )
    joined = docs.join(ranges, docs[key] == F.col("_doc"), "left")
    new = {"kept": "string" if as_text else "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    return with_computed(joined, [text, "_ranges"], compute, new, drop=("_doc", "_ranges"))
