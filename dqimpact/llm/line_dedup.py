"""Incremental, reversible removal of lines that many documents share.

A store keeps one reference per line and document in shared tables, so documents can be added and
removed later and the counts stay exact. Cuckoo filters, one per shard of the line hashes, hold the
lines that enough documents share. They are small, support deletion, and spare every other line the
look-up in the exact table. A filter may let a line through by mistake; the exact table then decides.

Lines are compared without white space at their ends and with A-Z as a-z, by 128-bit hashes. A shared
line stays only in the document with the largest key. NULL texts count as one empty line. Rows with
a NULL key are neither counted nor changed; rows with equal keys count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.llm.row_columns import with_computed
from dqimpact.llm.worker_memory import releasing
from dqimpact.session import new_output_dir

MIN_DOCS = 3
MIN_CHARS = 20
LINES_PER_SHARD = 200_000
MAX_FILTER_BYTES = 64 * 2**20

_SPACES = " \t\n\v\f\r"
_LINE = ["high", "low"]


def line_hash(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """Hash of a line's key; None for lines too short to count."""
    line = line.strip(_SPACES)
    if len(line) < min_chars:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest()


class CuckooFilter:
    """Set of 64-bit hashes with deletion, four 16-bit marks to a bucket.

    A filter that runs full answers "maybe" to everything from then on.
    """

    SLOTS = 4

    def __init__(self, capacity: int = 0, data: bytes | None = None):
        if data is None:
            size = 1 << max(4, int(capacity / self.SLOTS / 0.8).bit_length())
            self.table = np.zeros((size, self.SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(data, np.uint16).reshape(-1, self.SLOTS).copy()

    @property
    def full(self) -> bool:
        return len(self.table) == 1

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        marks = (hashes >> np.uint64(48)) | np.uint64(1)
        first = hashes & mask
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, place, mark):
        return (place ^ (mark * np.uint64(0x5BD1E995))) & np.uint64(len(self.table) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(hashes), bool)
        marks, first, second = self._places(hashes)
        marks = marks[:, None]
        return (self.table[first] == marks).any(1) | (self.table[second] == marks).any(1)

    def add(self, hashes: np.ndarray) -> None:
        for mark, *places in zip(*self._places(hashes)):
            if self.full or not self._put(mark, places):
                self.table = np.zeros((1, self.SLOTS), np.uint16)
                return

    def _put(self, mark, places) -> bool:
        for turn in range(500):
            for place in places:
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    return True
            slot = turn % self.SLOTS
            place = places[turn % len(places)]
            mark, self.table[place, slot] = self.table[place, slot], mark
            places = [self._other(place, np.uint64(mark))]
        return False

    def remove(self, hashes: np.ndarray) -> None:
        if self.full:
            return
        for mark, *places in zip(*self._places(hashes)):
            for place in places:
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break


class LineStore:
    """The lines of a changing set of documents.

    Every change writes new tables under ``folder`` and leaves the earlier ones, so a job that is
    stopped midway can be run again from the last version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_docs: int = MIN_DOCS,
        min_chars: int = MIN_CHARS,
        key: str = "doc_id",
        text: str = "text",
    ):
        self._spark, self._folder = spark, folder or new_output_dir(spark, "line-store")
        self._min_docs, self._min_chars, self._key, self._text = min_docs, min_chars, key, text
        self._changes: list[str] = []
        self._shared: DataFrame | None = None
        self._filters: DataFrame | None = None
        self._shards = 0

    def add(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take documents out again; they must be as they were when added."""
        self._change(docs, -1)

    def _save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._folder}/{name}-{len(self._changes)}"
        df.write.parquet(path)
        return self._spark.read.parquet(path)

    def _rows(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col(self._key).cast("bigint").alias("doc"), F.coalesce(self._text, F.lit("")).alias("_text")
        )

    def _references(self, docs: DataFrame, filters: list | None = None) -> DataFrame:
        """One row per document and distinct long line, only for lines that pass ``filters`` if given."""
        min_chars, n_shards = self._min_chars, self._shards

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shards = {n: CuckooFilter(data=data) for n, data in filters or ()}
            for batch in batches:
                docs_, found = [], []
                for doc, text in zip(batch["doc"], batch["_text"]):
                    lines = {line_hash(line, min_chars) for line in text.split("\n")} - {None}
                    found += lines
                    docs_ += [doc] * len(lines)
                pairs = np.frombuffer(b"".join(found), "<u8").reshape(-1, 2)
                out = pd.DataFrame({"high": pairs[:, 0].view("i8"), "low": pairs[:, 1].view("i8"), "doc": docs_})
                if filters is not None:
                    at = pairs[:, 1] % np.uint64(max(n_shards, 1))
                    passed = np.zeros(len(out), bool)
                    for n, shard in shards.items():
                        own = np.flatnonzero(at == n)
                        passed[own] = shard.contains(pairs[own, 0])
                    out = out[passed]
                yield out.astype({"doc": "int64"})

        return self._rows(docs).where("doc IS NOT NULL").mapInPandas(releasing(run), "high bigint, low bigint, doc bigint")

    def _change(self, docs: DataFrame, by: int) -> None:
        self._save(self._references(docs).withColumn("change", F.lit(by)), "references")
        self._changes.append(f"{self._folder}/references-{len(self._changes)}")
        held = self._spark.read.parquet(*self._changes).groupBy(*_LINE, "doc").agg(F.sum("change").alias("n"))
        counts = held.where("n > 0").groupBy(*_LINE).agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))
        before, self._shared = self._shared, self._save(counts.where(F.col("n_docs") >= self._min_docs), "shared")
        self._filters = self._save(self._filtered(before), "filters")

    def _filtered(self, before: DataFrame | None) -> DataFrame:
        """The filters after the lines that have become shared, or no longer are."""
        if before is None:
            self._shards = 1 + self._shared.count() // LINES_PER_SHARD
            moves = self._shared.select(*_LINE, F.lit(1).alias("change"))
            old = self._spark.createDataFrame([], "shard bigint, data binary")
        else:
            moves = self._shared.join(before, _LINE, "left_anti").select(*_LINE, F.lit(1).alias("change")).union(
                before.join(self._shared, _LINE, "left_anti").select(*_LINE, F.lit(-1).alias("change"))
            )
            old = self._filters

        def update(old_rows: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
            hashes, change = moved["high"].to_numpy("i8").view("u8"), moved["change"].to_numpy()
            data = old_rows["data"].iloc[0] if len(old_rows) else None
            shard = CuckooFilter(2 * max(len(moved), LINES_PER_SHARD // 8), data)
            shard.remove(hashes[change < 0])
            shard.add(hashes[change > 0])
            number = (old_rows if len(old_rows) else moved)["shard"].iloc[0]
            return pd.DataFrame({"shard": [number], "data": [shard.table.tobytes()]})

        unsigned = F.expr(f"CAST(pmod(CAST(low AS DECIMAL(20)) + if(low < 0, 18446744073709551616BD, 0BD), {self._shards}) AS BIGINT)")
        placed = moves.withColumn("shard", unsigned)
        return old.groupBy("shard").cogroup(placed.groupBy("shard")).applyInPandas(update, "shard bigint, data binary")

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``text`` freed of shared lines, and with ``n_lines`` before and ``n_dropped``.

        The filters go to the tasks only while they take at most ``MAX_FILTER_BYTES`` together; beyond
        that, every line is looked up in the exact table.
        """
        size = self._filters.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        filters = [tuple(r) for r in self._filters.collect()] if size <= MAX_FILTER_BYTES else None
        extra = (
            self._references(docs, filters)
            .join(self._shared, _LINE)
            .where("doc != last_doc")
            .groupBy(F.col("doc").alias("_doc"))
            .agg(F.collect_set(F.struct(*_LINE)).alias("_extra"))
        )
        min_chars = self._min_chars

        def compute(texts: list, extras: list) -> list[list]:
            kept, counts, dropped = [], [], []
            for text, extra_lines in zip(texts, extras):
                lines = left = (text or "").split("\n")
                if extra_lines:
                    gone = {np.array([r["high"], r["low"]], "<i8").tobytes() for r in extra_lines}
                    left = [line for line in lines if line_hash(line, min_chars) not in gone]
                kept.append("\n".join(left))
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
            return [kept, counts, dropped]

        joined = docs.join(extra, docs[self._key].cast("bigint") == F.col("_doc"), "left")
        new = {self._text: "string", "n_lines": "long", "n_dropped": "long"}
        return with_computed(joined, [self._text, "_extra"], compute, new, drop=("_doc", "_extra"))
