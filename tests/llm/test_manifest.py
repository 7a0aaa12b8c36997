"""Merkle trees and proofs against trees built plainly from small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dqimpact.llm import merkle


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_digest("".join(last[k : k + 2])) for k in range(0, len(last), 2)])
    return levels


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_lead_to_the_root(spark, block_levels):
    rows = [(k, f"text {k}", "ab"[k % 3 // 2]) for k in range(37)]
    rows += [(3, "text 3", "a"), (3, "another", "a"), (None, None, "a"), (50, "", None), (51, None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("text"))).withColumn("tree", F.lit("clash"))
    proved = merkle.prove_rows(docs, "leaf", "lang", "doc_id", keep=("tree", "lang"), block_levels=block_levels)
    got = proved.withColumn("folded", merkle.folded_root(F.col("leaf"))).withColumn("proof", merkle.proof_text()).collect()

    def leaf(*values):
        return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for key, text, lang in rows:
        groups.setdefault(lang, []).append((key is not None, key, leaf(key, text)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([row[2] for row in sorted(groups[lang])]) for lang in order}
    root = _tree([trees[lang][-1][0] for lang in order])[-1][0]
    assert sorted(r["leaf"] for r in got) == sorted(row[2] for rows in groups.values() for row in rows)
    assert {r["root"] for r in got} == {r["folded"] for r in got} == {root}
    assert all(r["subroot"] == trees[r["lang"]][-1][0] and r["tree"] == "clash" for r in got)
    # 29 leaves need five siblings, less those that are missing at the edge, and four groups two more
    assert {len(r["proof"]) % 64 for r in got} == {0} and max(len(r["proof"]) for r in got) == 64 * (len(trees["a"]) + 1)


def test_a_block_asks_for_no_node_that_it_can_derive():
    assert merkle.missing_nodes({4, 5, 6, 7}, 13) == [(2, 0), (3, 1)]
    assert merkle.missing_nodes({12}, 13) == [(2, 2), (3, 0)]
    assert merkle.missing_nodes(set(range(13)), 13) == []


def test_an_empty_table_has_no_proofs(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.prove_rows(none, "leaf", "lang", "doc_id").count() == 0
