"""Token counts under a SentencePiece model, also for documents too long to encode at once.

A long text is encoded in overlapping chunks. Two neighbouring chunks are spliced at a place inside
their overlap where the whole text, too, has a token boundary: before a space that follows another
character. No piece of the vocabulary holds a space after another character (checked when the model
is loaded), so no merge can cross such a place. An overlap without one is widened until it has one
or the text ends. NULL and empty texts have no tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.llm.worker_memory import releasing

CHUNK_CHARS = 20_000
OVERLAP_CHARS = 200

_STABLE = re.compile(r"(?<=[^ ▁]) ")


class PieceCounter:
    """Counts the tokens that the model gives for whole texts."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        self._chunk, self._overlap = chunk, overlap
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self._splices = not any("▁" in p.lstrip("▁") for p in pieces) and (
            self._model.normalize("a\t  ﬁ ") == "▁a\t▁▁ﬁ▁"
        )

    def count(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if not self._long(t)]
        counts = iter(map(len, self._model.encode(short, num_threads=1)) if short else ())
        return [self._count_long(t) if self._long(t) else next(counts) for t in texts]

    def _long(self, text: str) -> bool:
        return self._splices and len(text) > self._chunk + self._overlap

    def _ends(self, text: str) -> list[int]:
        """Where each token ends, in bytes."""
        return [piece.end for piece in self._model.encode(text, return_type="proto").pieces]

    def _count_long(self, text: str) -> int:
        total, start, counted_from = 0, 0, 0
        while True:
            end, overlap = start + self._chunk + self._overlap, self._overlap
            splice = None
            while end < len(text):
                splice = _STABLE.search(text, max(end - overlap, counted_from + 1), end)
                if splice:
                    break
                end += overlap
                overlap *= 2
            piece = text[start:end]
            ends = self._ends(piece)
            low = len(text[start:counted_from].encode())
            high = len(piece.encode()) if splice is None else len(text[start : splice.start()].encode())
            marks = {0, *ends}
            if low not in marks or high not in marks:
                raise ValueError("chunk boundaries are no token boundaries under this model")
            # the space that the model puts before a text ends at byte 0
            total += sum((low < e or not counted_from) and e <= high for e in ends)
            if splice is None:
                return total
            counted_from = splice.start()
            start = max(end - overlap, start + 1)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model_file)
        for batch in batches:
            yield batch[[key, "n_bytes"]].assign(n_tokens=counter.count(batch["_text"].tolist()))

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "n_bytes", F.octet_length("_text").cast("bigint")
    )
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(releasing(run), f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")


def default_model_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
