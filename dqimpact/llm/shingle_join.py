"""Exact Jaccard self-join of documents on word shingles, as connected groups.

Documents of similar size share a partition of the shingle universe into segments. Two sets that are
similar enough differ in so few shingles that some segment must agree, exactly or but for one shingle.
So each set is indexed under its part of every segment, and for some segments also under that part with
one shingle left out. Which segments get these one-deletion neighbourhoods is decided for each size
band by their cost: they take more index entries, but let segments be wider and so match less by
chance. Pairs that meet are then compared in full.

Documents with equal sets are one node. In a few turns, every set is compared with one of the sets
under each of its entries, which joins large groups by few comparisons. Only sets that meet and are
still in different groups are then compared in pairs. A bitmap of each set rules out most pairs that
aren't similar before any text is read; for large sets, counts of their shingles in a few cells do.

Words are runs without white space, with A-Z as a-z. A text with fewer words than a shingle is one
shingle; NULL and texts without words have no shingles and link with nothing. Rows with a NULL key are left
out; rows with equal keys count as one document, linked if their texts differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.components import connected_components
from dqimpact.llm.worker_memory import releasing
from dqimpact.session import new_output_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
PAIRS_PER_TASK_KEY = 5_000
MAX_BROADCAST_PAIRS = 500_000

STAR_TURNS = 2

ENTRIES_AT_ONCE = 500_000
TEXTS_AT_ONCE = 500
LARGE_SET = 800

_CHANCE_COST = 100.0
# an entry's tag within its bucket and the set's reference share 64 bits
_TAG_BITS, _REF_BITS = 28, 36


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    hashes = np.fromiter(map(_words.__getitem__, words), "u8", len(words))
    width = min(size, len(words))
    if not width:
        return hashes
    total = np.full(len(words) - width + 1, width, "u8")
    for k in range(width):
        total = _mix(total) + hashes[k : k + len(total)]
    return np.unique(_mix(total))


class SegmentIndex:
    """Index entries under which any two sets of at least ``percent`` similarity meet."""

    def __init__(self, percent: int):
        self._percent = percent
        self._starts = [1]
        self._allocations: dict[int, tuple[int, int, int]] = {}

    def band(self, size: int) -> int:
        """Sets of similar sizes are in the same or in neighbouring bands."""
        while self._starts[-1] <= size:
            self._starts.append(self._starts[-1] * 100 // self._percent + 1)
        return int(np.searchsorted(self._starts, size, "right")) - 1

    def allocation(self, band: int) -> tuple[int, int, int]:
        """Segments to match exactly, segments to match but for one shingle, and spare matches."""
        if band in self._allocations:
            return self._allocations[band]
        while len(self._starts) < band + 2:
            self.band(self._starts[-1])
        largest = self._starts[band + 1] - 1
        differing = 2 * largest * (100 - self._percent) // (100 + self._percent)
        spare = int(differing >= 2)
        needed = differing + 1 + spare

        def cost(deleting: int) -> float:
            segments = needed - deleting
            width = largest / segments
            return segments + deleting * width + _CHANCE_COST * segments * 2.0**-width

        deleting = min(range(needed // 2 + 1), key=cost)
        self._allocations[band] = needed - 2 * deleting, deleting, spare
        return self._allocations[band]

    def entries(self, shingles: np.ndarray) -> np.ndarray:
        """Entries of a set, as 64-bit numbers."""
        if not len(shingles):
            return shingles
        own, found = self.band(len(shingles)), []
        for band in (own, own + 1):
            exact, deleting, spare = self.allocation(band)
            segments = exact + deleting
            at = (_mix(shingles + np.uint64(band)) % np.uint64(segments)).astype("i8")
            parts = np.zeros(segments, "u8")
            np.add.at(parts, at, shingles)
            counts = np.bincount(at, minlength=segments)
            # parts that many sets share because nearly nothing is in them
            thin = counts <= (np.arange(segments) >= exact)
            weight = thin[:exact].sum() + 2 * thin[exact:].sum()
            use = counts > 0 if weight <= spare else np.ones(segments, bool)
            name = _mix(np.arange(segments, dtype="u8") + np.uint64(band << 32))
            found.append(_mix(parts[use] + name[use]))
            if deleting:
                near = (at >= exact) & ((counts[at] > 1) | (weight > spare))
                found.append(_mix(parts[at[near]] - shingles[near] + name[at[near]]))
        return np.concatenate(found)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """``8 * 64`` bits, each the parity of the shingles that fall on it.

    Two sets differ in at least as many shingles as their bits differ in places.
    """
    bits = np.bincount((shingles % np.uint64(512)).astype("i8"), minlength=512) & 1
    return np.packbits(bits.astype("u1")).view("i8")


def cell_counts(shingles: np.ndarray) -> np.ndarray | None:
    """Numbers of shingles in 512 cells, for sets so large that parities say little; else None.

    Two sets differ in at least as many shingles as their counts differ by in total.
    """
    if len(shingles) < LARGE_SET:
        return None
    return np.bincount((shingles % np.uint64(512)).astype("i8"), minlength=512).astype("i4")


def _without_distant(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) but for large sets whose cell counts show that they aren't similar enough."""
    large = nodes.where("cells IS NOT NULL")
    x = large.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("cells").alias("cells_a"))
    y = large.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("cells").alias("cells_b"))
    differing = "aggregate(zip_with(cells_a, cells_b, (p, q) -> abs(p - q)), 0L, (total, d) -> total + d)"
    similar = f"{100 + percent} * {differing} <= {100 - percent} * (n_a + n_b)"
    return (
        pairs.select("a", "b").join(x, "a", "left").join(y, "b", "left")
        .where(f"cells_a IS NULL OR cells_b IS NULL OR {similar}")
        .select("a", "b")
    )


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """False only for sets that are certainly not similar enough."""
    differing = " + ".join(f"bit_count({x}.bits[{k}] ^ {y}.bits[{k}])" for k in range(8))
    return F.expr(
        f"""100 * least({x}.n_shingles, {y}.n_shingles) >= {percent} * greatest({x}.n_shingles, {y}.n_shingles)
            AND {100 + percent} * ({differing}) <= {100 - percent} * ({x}.n_shingles + {y}.n_shingles)"""
    )


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: documents) that are similar.

    Each document's text goes to the pairs that need it. A task reads them in order, one ``a`` and then
    its ``b``, and holds two sets at a time. An ``a`` of many pairs is dealt to several tasks. Up to
    ``MAX_BROADCAST_PAIRS`` pairs go to the texts; more are joined with them by a shuffle.
    """
    salts = (F.col("n") / PAIRS_PER_TASK_KEY).cast("int")
    counts = pairs.groupBy("a").agg(F.count("*").alias("n"))
    salted = pairs.join(counts.select("a", salts.alias("salts")), "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("salts") + 1).alias("salt"), "b"
    )
    every_salt = F.explode(F.sequence(F.lit(0).cast("bigint"), salts.cast("bigint"))).alias("salt")
    heads = counts.select("a", every_salt, F.lit(None).cast("bigint").alias("b"))
    needs = (
        salted.union(heads)
        .groupBy(F.coalesce("b", "a").alias("doc"))
        .agg(F.collect_list(F.struct("a", "salt", "b")).alias("need"))
    )
    if pairs.count() <= MAX_BROADCAST_PAIRS:
        needs = F.broadcast(needs)
    sent = (
        docs.join(needs, "doc")
        .select("text", F.explode("need").alias("need"))
        .select("need.*", "text")
        .repartition("a", "salt")
        .sortWithinPartitions("a", "salt", F.asc_nulls_first("b"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head = None
        for batch in batches:
            found = []
            for a, b, text in zip(batch["a"], batch["b"], batch["text"]):
                shingles = shingle_set(text, size)
                if pd.isna(b):
                    head = shingles
                elif _similar(head, shingles, percent):
                    found.append((a, int(b)))
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return sent.mapInPandas(releasing(run), "a bigint, b bigint")


def _batch(schema: pa.Schema, size: int, **columns: list | np.ndarray) -> pa.RecordBatch:
    """A batch with these columns; the others of ``schema`` are NULL."""
    arrays = [
        pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


_BITS = pa.list_(pa.int64())
_DOC = [("doc", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.int64()), ("bits", _BITS),
        ("cells", pa.list_(pa.int32()))]
_DEALT = pa.schema([("deal", pa.int64()), ("bucket", pa.int64()), ("met", pa.bool_()), ("packed", pa.binary()), *_DOC])
_FOUND = pa.schema([*_DOC, ("entry", pa.int64()), ("ref", pa.int64())])
_DOC_TYPES = "doc bigint, n_shingles bigint, same bigint, bits array<bigint>, cells array<int>"


def _deal(entries: np.ndarray, refs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Index entries of many sets, packed into one row for each bucket.

    Of an entry that several of the sets have, one set goes to the bucket. All of them go to any other
    place, as known to meet, so that an entry of very many sets isn't gathered in its bucket.
    """
    bucket = (entries >> np.uint64(_TAG_BITS)) % np.uint64(buckets)
    packed = (entries << np.uint64(_REF_BITS)) | refs
    order = np.argsort(bucket.astype("u2") if buckets < 2**16 else bucket, kind="stable")
    bucket, packed = bucket[order], packed[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    rows = []
    for number, part in zip(bucket[starts].tolist(), np.split(packed, starts[1:])):
        part = np.unique(part)
        again = np.diff(part >> np.uint64(_REF_BITS), prepend=np.uint64(2**63)) == 0
        rows.append((number, number, False, part[~again].tobytes()))
        if again.any():
            several = again | np.append(again[1:], False)
            deal = xxhash.xxh3_64_intdigest(part.tobytes()) % buckets
            rows.append((deal, number, True, part[several].tobytes()))
    deal, bucket, met, data = map(list, zip(*rows))
    return _batch(_DEALT, len(rows), deal=deal, bucket=bucket, met=met, packed=data)


def _meeting(bucket: int, packed: list[bytes], met: bool) -> pa.RecordBatch:
    """Entries of one bucket that several sets have, with these sets."""
    part = np.unique(np.frombuffer(b"".join(packed), "u8"))
    tags = part >> np.uint64(_REF_BITS)
    if not met:
        again = np.diff(tags, prepend=np.uint64(2**63)) == 0
        several = again | np.append(again[1:], False)
        part, tags = part[several], tags[several]
    entry = tags.astype("i8") + (bucket << _TAG_BITS)
    return _batch(_FOUND, len(part), entry=entry, ref=(part & np.uint64(2**_REF_BITS - 1)).astype("i8"))


def _index(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows of documents (``doc``, ``n_shingles``, ``same``, ``bits``, ``cells``) and of index entries that several sets
    have (``entry``, ``ref``: the low bits of ``same``).

    Entries and references are shortened to 64 bits together. Where shortened ones agree by chance, a few
    more pairs are compared, but none is missed.
    """
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen, entries, refs, held = SegmentIndex(percent), set(), [], [], 0
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            docs = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                shingles = shingle_set(text, size)
                same = xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None
                docs.append((doc, len(shingles), same, parity_bits(shingles), cell_counts(shingles)))
                if same is None or same in seen:
                    continue
                seen.add(same)
                entries.append(index.entries(shingles))
                refs.append(np.full(len(entries[-1]), same & (2**_REF_BITS - 1), "u8"))
                held += len(entries[-1])
                if held >= ENTRIES_AT_ONCE:
                    yield _deal(np.concatenate(entries), np.concatenate(refs), buckets)
                    seen, entries, refs, held = set(), [], [], 0
            if docs:
                doc, n, same, bits, cells = map(list, zip(*docs))
                deal = [d % buckets for d in doc]
                yield _batch(_DEALT, len(docs), deal=deal, doc=doc, n_shingles=n, same=same, bits=bits, cells=cells)
        if held:
            yield _deal(np.concatenate(entries), np.concatenate(refs), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            docs = batch.filter(pc.is_valid(batch.column("doc")))
            yield _batch(_FOUND, len(docs), **{name: docs.column(name) for name, _ in _DOC})
            index = batch.filter(pc.is_valid(batch.column("bucket")))
            for bucket, met, packed in zip(*(index.column(c).to_pylist() for c in ("bucket", "met", "packed"))):
                if met:
                    yield _meeting(bucket, [packed], True)
                    continue
                if bucket != now and held:
                    yield _meeting(now, held, False)
                    held = []
                now = bucket
                held.append(packed)
        if held:
            yield _meeting(now, held, False)

    dealt = rows.mapInArrow(releasing(sets), f"deal bigint, bucket bigint, met boolean, packed binary, {_DOC_TYPES}")
    gathered = dealt.repartition("deal").sortWithinPartitions("met", "bucket")
    return gathered.mapInArrow(releasing(meet), f"{_DOC_TYPES}, entry bigint, ref bigint")


def group_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key reachable over similar documents."""
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "shingle-join")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.coalesce(text, F.lit("")).alias("text")).where(
        "doc IS NOT NULL"
    )
    indexed = save(_index(rows, shingle_words, percent), "index")
    found = indexed.where("doc IS NOT NULL")
    nodes = save(
        found.where("same IS NOT NULL")
        .groupBy("same", "n_shingles")
        .agg(F.min("doc").alias("node"), F.first("bits").alias("bits"), F.first("cells").alias("cells")),
        "nodes",
    )
    refs = nodes.select("node", F.col("same").bitwiseAND(F.lit(2**_REF_BITS - 1)).alias("ref"))
    met = save(indexed.where("entry IS NOT NULL").join(refs, "ref").select("entry", "node"), "met")
    sketches = nodes.select("node", "n_shingles", "bits")

    links = spark.createDataFrame([], "a bigint, b bigint")
    # first the sets with the most shared entries are compared with the others, later any
    groups = nodes.select("node", F.col("node").alias("group")).join(
        met.groupBy("node").agg(F.count("*").alias("order")), "node"
    )
    for turn in range(STAR_TURNS + 1):
        members = met.join(groups, "node")
        heads = (
            members.groupBy("entry")
            .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("order", "node", "group")).alias("head"))
            .where("low != high")
            .select("entry", "head")
        )
        if turn < STAR_TURNS:
            pairs = (
                members.join(heads, "entry")
                .where("group != head.group")
                .select(F.col("head.node").alias("a"), F.col("node").alias("b"))
                .distinct()
                .join(sketches.select(F.col("node").alias("a"), F.struct("n_shingles", "bits").alias("x")), "a")
                .join(sketches.select(F.col("node").alias("b"), F.struct("n_shingles", "bits").alias("y")), "b")
                .where(_may_be_similar("x", "y", percent))
            )
        else:
            apart = save(members.join(heads, "entry").join(sketches, "node"), "apart")
            one = F.struct("node", "n_shingles", "bits", "group")
            pairs = (
                apart.select("entry", one.alias("x"))
                .join(apart.select("entry", one.alias("y")), "entry")
                .where("x.node < y.node AND x.group != y.group")
                .where(_may_be_similar("x", "y", percent))
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
                .distinct()
            )
        tried = save(_without_distant(pairs, nodes, percent), f"pairs-{turn}")
        links = links.union(save(_verified(rows, tried, shingle_words, percent), f"links-{turn}"))
        if turn < STAR_TURNS:
            joined = nodes.select("node").join(connected_components(links), "node", "left")
            group = F.coalesce("component", "node").alias("group")
            groups = save(joined.select("node", group, F.xxhash64("node", F.lit(turn)).alias("order")), f"groups-{turn}")
    repeated_keys = found.where("same IS NOT NULL").join(nodes.select("same", "node"), "same").where("doc != node").select(
        F.col("node").alias("a"), F.col("doc").alias("b")
    )
    groups = connected_components(links.union(repeated_keys))
    return (
        found.groupBy("doc").agg(F.max("n_shingles").alias("n_shingles"))
        .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    )
