"""Fast encodings from the JSON files of byte-level tokenizers."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# The pattern that cuts a text into the words within which byte pairs are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Such files write each byte as one character: these as they are, the others as those from 256 on.
_PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding of the file, with its added tokens as special ones.

    Raises ``ValueError`` for other kinds of tokenizer, whose ids this encoding would not give.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        content = json.load(lines)
    other = [b for b in range(256) if b not in set(_PLAIN_BYTES)]
    byte_of = {chr(b): b for b in _PLAIN_BYTES} | {chr(256 + n): b for n, b in enumerate(other)}
    model, cut = content["model"], content["pre_tokenizer"] or {}
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", ())]
    made = [model["vocab"]["".join(m)] for m in merges]
    if content["normalizer"] or model["type"] != "BPE" or not plain or made != sorted(set(made)):
        raise ValueError("not a byte-level tokenizer that merges in the order of its ids")
    return tiktoken.Encoding(
        "byte-level",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={bytes(map(byte_of.__getitem__, token)): n for token, n in model["vocab"].items()},
        special_tokens={t["content"]: t["id"] for t in content["added_tokens"]},
    )
