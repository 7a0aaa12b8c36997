"""Align the tokens that two tokenizers give for the same texts, and count which go together.

A byte-level tokenizer and a SentencePiece model cut a text at different places. Where both cut, a group of
tokens of the one stands for a group of the other. Two tokens are linked if they share bytes.

How many documents link a pair of ids is counted in vectors without keys: the distinct pairs of the corpus
get numbers from a minimal perfect hash, each task counts by these numbers, and the vectors are summed in a
tree. The documents are then aligned again, now from their stored ids, and look up their pairs; the hash
keeps its keys, so that no pair can pass for another. Pairs are handled ``PAIRS_AT_ONCE`` at a time, which
bounds the memory of workers and driver for any vocabulary.

NULL and empty texts have no tokens, nor have texts that a tokenizer doesn't spell byte by byte. Repeated
keys are documents of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.byte_level import load_encoding
from dqimpact.llm.pair_hash import SLOTS, PairHash, slot_of
from dqimpact.llm.row_columns import with_computed
from dqimpact.llm.worker_memory import releasing
from dqimpact.session import new_output_dir

BYTES_AT_ONCE = 2_000_000
PAIRS_AT_ONCE = 8_000_000
SUMMED_AT_ONCE = 64


class Vocabularies:
    """Both tokenizers, and how many bytes each of their tokens has."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self._encoding = load_encoding(byte_level_file)
        self._model = SentencePieceProcessor(model_file=piece_file)
        size = self._encoding.n_vocab
        self._a = [b""] * size
        for n in range(size):
            try:
                self._a[n] = self._encoding.decode_single_token_bytes(n)
            except KeyError:
                continue
        self._b = []
        for n in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(n)
            self._b.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(n) else piece.replace("▁", " ").encode())
        self.lengths = [np.array([*map(len, tokens)], "i8") for tokens in (self._a, self._b)]
        # an id's text with the sign that follows it inside of a group, and at its end
        self.marks = [
            [f"{n}{sign}".encode() for n in range(len(tokens)) for sign in signs]
            for tokens, signs in ((self._a, ",|"), (self._b, ",;"))
        ]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both tokenizers for each text, with a space before it."""
        for text, b in zip(texts, self._model.encode(texts, num_threads=1)):
            a = self._encoding.encode_ordinary(" " + text) if text else []
            whole = b" " + text.encode()
            if b"".join(map(self._a.__getitem__, a)) != whole or b"".join(map(self._b.__getitem__, b)) != whole:
                a = b = []
            yield np.array(a, self.types[0]), np.array(b, self.types[1])

    @property
    def types(self) -> tuple[str, str]:
        return tuple("<u2" if len(n) <= 2**16 else "<u4" for n in self.lengths)


@lru_cache(maxsize=2)
def _vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    return Vocabularies(byte_level_file, piece_file)


class Links(NamedTuple):
    """The linked tokens of some documents, in the order of their texts."""

    a: np.ndarray  # which token of all documents together
    b: np.ndarray
    ends: np.ndarray  # whether a group ends here
    first: np.ndarray  # the first link of each document, and the end of the last


def align(a_bytes: np.ndarray, b_bytes: np.ndarray, sizes: np.ndarray) -> Links:
    """Links between tokens of the given lengths; ``sizes`` are those of the documents that they spell."""
    cut = np.zeros(int(sizes.sum()) + 1, "u1")
    cut[np.cumsum(a_bytes)] = 1
    cut[np.cumsum(b_bytes)] |= 2
    cut[0] = 0
    ends = np.flatnonzero(cut)
    by_a, by_b = cut[ends] & 1, cut[ends] >> 1
    first = np.searchsorted(ends, np.concatenate([[0], np.cumsum(sizes)]), "right")
    return Links(np.cumsum(by_a, dtype="i8") - by_a, np.cumsum(by_b, dtype="i8") - by_b, (by_a & by_b).astype(bool), first)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each document's values."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype="i8")])[first])


def _group_digests(v: Vocabularies, ids: list[np.ndarray], links: Links) -> list[str]:
    """SHA-256 over each document's groups, written as ``a1,a2|b1;a3|b2``."""
    group = np.cumsum(links.ends) - links.ends
    last = np.concatenate([np.diff(links.a) > 0, [True]]), np.concatenate([np.diff(links.b) > 0, [True]])
    groups = group[last[0]], group[last[1]]
    closing = links.ends[last[0]], links.ends[last[1]]
    before = [np.concatenate([[0], np.cumsum(np.bincount(g))]) for g in groups]
    marks = np.zeros(len(ids[0]) + len(ids[1]), "i8")
    marks[np.arange(len(ids[0])) + before[1][groups[0]]] = 2 * ids[0].astype("i8") + closing[0]
    marks[np.arange(len(ids[1])) + before[0][groups[1] + 1]] = 2 * ids[1].astype("i8") + closing[1] + len(v.marks[0])
    written, every = marks.tolist(), v.marks[0] + v.marks[1]
    done = np.concatenate([[0], np.cumsum(links.ends)])[links.first]  # groups before each document
    starts = (before[0][done] + before[1][done]).tolist()
    return [
        sha256(b"".join(map(every.__getitem__, written[s:e]))[:-1]).hexdigest() if e > s else ""
        for s, e in zip(starts, starts[1:])
    ]


def _portions(sizes: list[int]) -> Iterator[slice]:
    """Slices of neighbouring rows with about ``BYTES_AT_ONCE`` bytes."""
    start = held = 0
    for end, size in enumerate(sizes, 1):
        held += size
        if held >= BYTES_AT_ONCE or end == len(sizes):
            yield slice(start, end)
            start, held = end, 0


def _stored_links(v: Vocabularies, stored: list[list[bytes]]) -> tuple[np.ndarray, Links]:
    """The pairs of stored documents, each as one number, and their links."""
    ids = [np.frombuffer(b"".join(part), kind) for part, kind in zip(stored, v.types)]
    lengths = [n[i] for n, i in zip(v.lengths, ids)]
    counts = np.array([len(x) for x in stored[0]], "i8") // np.dtype(v.types[0]).itemsize
    sizes = _sums(lengths[0], np.concatenate([[0], np.cumsum(counts)]))
    links = align(*lengths, sizes)
    return ids[0].astype("i8")[links.a] * len(v.lengths[1]) + ids[1][links.b], links


def _in_tree(folder: str, parts: DataFrame, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Combine the arrays ``data`` of each ``slot``, at most ``SUMMED_AT_ONCE`` in one task."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        data = reduce(combine, (np.frombuffer(x, "i8") for x in rows["data"]))
        return pd.DataFrame({"slot": rows["slot"][:1], "part": rows["part"][:1] // SUMMED_AT_ONCE, "data": [data.tobytes()]})

    spark, turn = parts.sparkSession, 0
    while True:
        parts.write.parquet(f"{folder}/{turn}")
        parts = spark.read.parquet(f"{folder}/{turn}")
        if not (parts.agg(F.max("part")).first()[0] or 0):
            return parts
        groups = parts.groupBy("slot", F.floor(F.col("part") / SUMMED_AT_ONCE))
        parts, turn = groups.applyInPandas(run, "slot int, part bigint, data binary"), turn + 1


def _by_task(stored: DataFrame, gather: Callable[[Iterator[np.ndarray]], Iterator[tuple[int, np.ndarray]]], files: tuple) -> DataFrame:
    """``slot``, ``part`` and ``data`` of what ``gather`` makes of the distinct pairs of a task's documents."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        v = _vocabularies(*files)
        for batch in batches:
            a, b = batch.column("_a").to_pylist(), batch.column("_b").to_pylist()
            for some in _portions([4 * len(x) for x in a]):
                keys, links = _stored_links(v, [a[some], b[some]])
                doc = np.repeat(np.arange(len(links.first) - 1), np.diff(links.first))
                order = np.lexsort((doc, keys))
                keys, doc = keys[order], doc[order]
                yield keys[np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(doc) != 0)])[: len(keys)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() + 1  # 0 is left for what the tree ends in
        for slot, data in gather(pairs(batches)):
            yield pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()), "part": [part], "data": [data.tobytes()]})

    return stored.select("_a", "_b").mapInArrow(releasing(run), "slot int, part bigint, data binary")


def _distinct(keys: Iterator[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    known = np.zeros(0, "i8")
    waiting = []
    for some in keys:
        waiting.append(np.unique(some))
        if sum(map(len, waiting)) > 4_000_000:
            known, waiting = np.unique(np.concatenate([known, *waiting])), []
    known = np.unique(np.concatenate([known, *waiting]))
    slots = slot_of(known)
    yield from ((slot, known[slots == slot]) for slot in np.unique(slots).tolist())


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with these columns; columns of the same names are replaced.

    ``n_a`` and ``n_b`` count the tokens of both tokenizers, ``n_groups`` the groups, ``n_links`` the linked
    tokens, ``count_sum`` in how many documents each link's ids are linked, summed, and ``n_best`` the links whose
    ids are linked in as many documents as any with the same first id. ``groups_sha256`` is the digest of the
    groups, empty without tokens.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "token-pairs")
    files = byte_level_file, piece_file

    def encode(texts: list) -> list[list]:
        v, out = _vocabularies(*files), []
        texts = [t or "" for t in texts]
        for some in _portions([*map(len, texts)]):
            both = [*v.encode(texts[some])]
            ids = [np.concatenate(side) for side in zip(*both)]
            sizes = np.array([v.lengths[0][a].sum() for a, _ in both], "i8")
            links = align(*[n[i] for n, i in zip(v.lengths, ids)], sizes)
            counts = [len(a) for a, _ in both], [len(b) for _, b in both]
            found = _sums(links.ends, links.first), np.diff(links.first), _group_digests(v, ids, links)
            out.append([*counts, *map(list, found), [a.tobytes() for a, _ in both], [b.tobytes() for _, b in both]])
        return [sum(parts, []) for parts in zip(*out)] or [[]] * 7

    new = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "_a": "binary", "_b": "binary"}
    with_computed(docs, [text], encode, new, drop=(text, "n_best", "count_sum")).write.parquet(f"{folder}/ids")
    stored = spark.read.parquet(f"{folder}/ids")

    union = _in_tree(f"{folder}/pairs", _by_task(stored, _distinct, files), np.union1d)
    sizes = {r["slot"]: r["n"] for r in union.select("slot", (F.octet_length("data") / 8).cast("bigint").alias("n")).collect()}
    turns: list[list[int]] = [[]]
    for slot in range(SLOTS):
        if turns[-1] and sum(sizes.get(s, 0) for s in [*turns[-1], slot]) > PAIRS_AT_ONCE:
            turns.append([])
        turns[-1].append(slot)

    best, counted = np.zeros(0, "i8"), []
    n_b = len(_vocabularies(*files).lengths[1])
    for turn, slots in enumerate(turns):
        hashed = PairHash({r["slot"]: np.frombuffer(r["data"], "i8") for r in union.where(F.col("slot").isin(slots)).collect()})
        shared = spark.sparkContext.broadcast(hashed)

        def count(keys: Iterator[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
            counts = np.zeros(len(shared.value), "i8")
            for some in keys:
                at = shared.value.number(some)
                np.add.at(counts, at[at >= 0], 1)
            yield 0, counts

        total = _in_tree(f"{folder}/counts-{turn}", _by_task(stored, count, files), np.add).first()
        counts = np.frombuffer(total["data"], "i8") if total else np.zeros(len(hashed), "i8")
        firsts = hashed.keys // n_b
        best = np.concatenate([best, np.zeros(max(0, int(firsts.max(initial=-1)) + 1 - len(best)), "i8")])
        np.maximum.at(best, firsts, counts)
        counted.append((shared, counts))
    return _looked_up(stored, counted, best, files, folder)


def _looked_up(stored: DataFrame, counted: list, best: np.ndarray, files: tuple, folder: str) -> DataFrame:
    """Add up what each turn's pairs give a document."""
    spark = stored.sparkSession
    most = spark.sparkContext.broadcast(best)
    rows = stored.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for turn, (hashed, counts) in enumerate(counted):
        counts = spark.sparkContext.broadcast(counts)

        def look_up(a: list, b: list, n_best: list, count_sum: list, hashed=hashed, counts=counts) -> list[list]:
            v, out = _vocabularies(*files), []
            for some in _portions([4 * len(x) for x in a]):
                keys, links = _stored_links(v, [a[some], b[some]])
                at = hashed.value.number(keys)
                known = np.where(at >= 0, counts.value[at], 0) if len(counts.value) else np.zeros(len(at), "i8")
                is_best = (at >= 0) & (known == most.value[keys // len(v.lengths[1])])
                out.append([_sums(x, links.first) + np.array(y[some], "i8") for x, y in ((is_best, n_best), (known, count_sum))])
            return [np.concatenate(x).tolist() for x in zip(*out)] or [[], []]

        rows = with_computed(rows, ["_a", "_b", "n_best", "count_sum"], look_up, {"n_best": "long", "count_sum": "long"})
        if turn + 1 < len(counted):
            rows.write.parquet(f"{folder}/looked-up-{turn}")
            rows = spark.read.parquet(f"{folder}/looked-up-{turn}")
    return rows.drop("_a", "_b")


def default_files(byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (byte_level, pieces))
