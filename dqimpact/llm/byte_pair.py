"""Byte-level BPE encoding by replaying the merges over a batch's distinct words, and decoding.

An inverted index leads from each merge to the places in the words where its token pair stands. The
merges are applied in rank order; one changes only its own places and the pairs beside them. A word
that occurs many times is merged once. NULL texts encode as empty.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.byte_level import SPLIT_PATTERN
from dqimpact.llm.text_pieces import MAX_REMEMBERED, PieceTokens
from dqimpact.llm.worker_memory import releasing


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word."""
    part: list[bytes] = []
    left: list[int] = []
    right: list[int] = []
    starts = []
    places: dict[int, list[int]] = defaultdict(list)
    rank_of = ranks.get
    for word in words:
        start, size = len(part), len(word)
        starts.append(start)
        part += [word[i : i + 1] for i in range(size)]
        left += [-1, *range(start, start + size - 1)][:size]
        right += [*range(start + 1, start + size), -1][:size]
        for i in range(size - 1):
            rank = rank_of(word[i : i + 2])
            if rank is not None:
                places[rank].append(start + i)
    order = list(places)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        waiting = sorted(places.pop(rank, ()))
        for done, at in enumerate(waiting, 1):
            after = right[at]
            if not part[at] or after < 0:
                continue
            merged = part[at] + part[after]
            if rank_of(merged) != rank:
                continue  # a neighbour has changed since this place was noted
            part[at], part[after] = merged, b""
            beyond = right[at] = right[after]
            before, lower = left[at], False
            if beyond >= 0:
                left[beyond] = at
                new = rank_of(merged + part[beyond])
                if new is not None:
                    if new not in places:
                        heapq.heappush(order, new)
                    places[new].append(at)
                    lower = new < rank
            if before >= 0:
                new = rank_of(part[before] + merged)
                if new is not None:
                    if new not in places:
                        heapq.heappush(order, new)
                    places[new].append(before)
                    lower |= new < rank
            if lower and done < len(waiting):  # that merge comes first, the rest of these later
                places[rank] = waiting[done:]
                heapq.heappush(order, rank)
                break
    ids = []
    for start, word in zip(starts, words):
        whole = ranks.get(word)
        ids.append([ranks[p] for p in part[start : start + len(word)] if p] if whole is None else [whole])
    return ids


class BytePairCodec:
    """Encodes and decodes texts by the ranks of one file."""

    def __init__(self, path: str):
        self._ranks = load_ranks(path)
        self._words: dict[str, bytes] = {}
        self._cut = regex.compile(SPLIT_PATTERN).findall
        self._tokens = [b""] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
        self._pieces = PieceTokens(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        cut = [self._cut(piece) for piece in pieces]
        if len(self._words) > MAX_REMEMBERED:
            self._words.clear()
        words = list({word for found in cut for word in found} - self._words.keys())
        merged = [w for w in words if w.encode() not in self._ranks]
        self._words.update((w, struct.pack("<I", self._ranks[w.encode()])) for w in {*words}.difference(merged))
        for word, ids in zip(merged, replay_merges([w.encode() for w in merged], self._ranks)):
            self._words[word] = struct.pack(f"<{len(ids)}I", *ids)
        ids_of = self._words.__getitem__
        return (b"".join(map(ids_of, found)) for found in cut)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        return self._pieces.encode(texts)

    def forget(self) -> None:
        """Free the memory of remembered words."""
        self._words.clear()
        self._pieces.forget()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``token_ids`` (binary, little-endian unsigned 32-bit) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(rank_file)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "token_ids": codec.encode(batch["_text"].tolist())})
        codec.forget()

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(releasing(run), f"`{key}` {kind}, token_ids binary")


def decode(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(rank_file)
        for batch in batches:
            yield batch.assign(decoded=[codec.decode(ids) for ids in batch["token_ids"]])

    rows = encoded.select(key, "token_ids")
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(releasing(run), f"`{key}` {kind}, token_ids binary, decoded binary")


def default_rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
