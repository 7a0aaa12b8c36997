"""Token groups, links and their counts against a walk over both token lists; odd texts included."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from dqimpact.llm import token_alignment
from dqimpact.llm.pair_hash import PairHash, slot_of


@pytest.fixture(scope="module")
def token_lists():
    """Each text's tokens as (id, bytes), by the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    byte_level, pieces = token_alignment.default_files()
    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    shown = {chr(n): n for n in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    rest = iter(sorted(set(range(256)) - {*shown.values()}))
    shown |= {chr(256 + k): n for k, n in enumerate(rest)}
    assert decoders.ByteLevel().decode([next(c for c, n in shown.items() if n == 32)]) == " "

    def tokens(text):
        first = [(t, bytes(shown[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids]
        second = [
            (t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode())
            for t in b.encode(text)
        ]
        whole = b" " + text.encode()
        same = text and all(b"".join(part for _, part in side) == whole for side in (first, second))
        return (first, second) if same else ([], [])

    return tokens


def _walk(first, second):
    ends = [np.cumsum([len(part) for _, part in side]).tolist() for side in (first, second)]
    starts = [[0, *e] for e in ends]
    links = [
        (first[i][0], second[j][0])
        for i in range(len(first))
        for j in range(len(second))
        if max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j])
    ]
    shared, low, groups = sorted({*ends[0]} & {*ends[1]}), 0, []
    for high in shared:
        groups.append("|".join(",".join(str(t) for (t, _), e in zip(side, es) if low < e <= high) for side, es in zip((first, second), ends)))
        low = high
    return links, groups


@pytest.mark.parametrize("at_once", [1_000, 8_000_000])
def test_alignment_matches_a_walk(spark, odd_docs, token_lists, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    texts = {r["doc_id"]: (r["text"] or "")[:1500] for r in odd_docs.collect()} | {20: "a▁b", 21: "naïve café", 22: "naïve café"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    found = {key: _walk(*token_lists(text)) for key, text in texts.items()}
    tokens = {key: [*map(len, token_lists(text))] for key, text in texts.items()}
    counts = Counter(pair for links, _ in found.values() for pair in {*links})
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    got = token_alignment.align_tokens(docs, *token_alignment.default_files()).collect()
    assert len(got) == len(texts)
    for r in got:
        links, groups = found[r["doc_id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (*tokens[r["doc_id"]], len(groups), len(links))
        assert r["count_sum"] == sum(counts[pair] for pair in links)
        assert r["n_best"] == sum(counts[pair] == best[pair[0]] for pair in links)
        assert r["groups_sha256"] == (sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_every_key_has_a_number_of_its_own():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**40, 50_000))
    slots = slot_of(keys)
    hashed = PairHash({slot: keys[slots == slot] for slot in range(0, 64, 2)})
    held = keys[slots % 2 == 0]
    assert sorted(hashed.number(held)) == [*range(len(hashed))] and len(hashed) == len(held)
    assert (hashed.number(keys[slots % 2 == 1]) == -1).all() and (hashed.number(held + 2**41) == -1).all()


def test_no_documents(no_docs):
    assert token_alignment.align_tokens(no_docs, *token_alignment.default_files()).count() == 0
