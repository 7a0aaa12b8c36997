"""Duplicate removal against brute force, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from dqimpact.llm import line_dedup, repeated_passages, shingle_join


def _texts(odd_docs):
    return {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}


def _groups(texts, size, percent):
    sets = {}
    for key, text in texts.items():
        words = text.encode().lower().split()
        width = min(size, len(words))
        sets[key] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_similar_documents_are_grouped(spark, odd_docs):
    draw = random.Random(5)
    texts = _texts(odd_docs)
    for base in range(100, 400, 20):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([6, 15, 40, 120, 1500]))]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy // 2 * max(1, len(words) // 100)):
                changed[draw.randrange(len(words))] = "other"
            texts[base + copy] = " ".join(changed)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.group_similar(docs, 3, 90).collect()}
    assert got == _groups(texts, 3, 90)


def test_similar_sets_share_an_index_entry():
    draw = np.random.default_rng(3)
    for percent in (80, 90):
        index = shingle_join.SegmentIndex(percent)
        for size in [*range(1, 60), 200, 900]:
            a = np.unique(draw.integers(0, 2**63, size, "u8"))
            for gone in range(size):
                b = np.unique(np.concatenate([a[gone:], draw.integers(0, 2**63, gone // 2, "u8")]))
                both = len(np.intersect1d(a, b))
                if 100 * both < percent * (len(a) + len(b) - both):
                    break
                assert len(a) == both == len(b) or len(np.intersect1d(index.entries(a), index.entries(b)))


def test_no_documents(no_docs):
    assert shingle_join.group_similar(no_docs).count() == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_repeated_strings_are_removed(spark, odd_docs):
    texts, size = _texts(odd_docs), 60
    texts[8], texts[9], texts[10] = texts[8][:3000], texts[9][-2500:], texts[10][500:3100]
    data = {key: text.encode() for key, text in texts.items()}
    seen = Counter(d[k : k + size] for d in data.values() for k in range(len(d) - size + 1))
    docs = spark.createDataFrame([*texts.items(), (None, texts[8])], "doc_id long, text string")
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs, size).collect()}
    assert got.pop(None)["n_removed"] == 0
    for key, d in data.items():
        covered = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if seen[d[k : k + size]] > 1:
                covered[k : k + size] = b"\1" * size
        assert got[key]["kept"] == bytes(c for c, gone in zip(d, covered) if not gone), key
        assert got[key]["n_spans"] == sum(bool(part) for part in bytes(covered).split(b"\0")), key


def test_shared_lines_come_back_when_documents_go(spark, odd_docs):
    store = line_dedup.LineStore(spark)
    store.add(odd_docs)
    cleaned = {r["doc_id"]: r for r in store.clean(odd_docs).collect()}
    assert {key: r["n_dropped"] for key, r in cleaned.items() if r["n_dropped"]} == {5: 1, 6: 1, 7: 2}
    assert cleaned[5]["text"] == "first ends here" and cleaned[1]["n_lines"] == 1
    store.remove(odd_docs.where("doc_id IN (6, 13)"))
    assert {r["n_dropped"] for r in store.clean(odd_docs.where("doc_id NOT IN (6, 13)")).collect()} == {0}
    store.add(odd_docs.where("doc_id = 13"))
    assert {r["doc_id"] for r in store.clean(odd_docs).where("n_dropped > 0").collect()} == {5, 6, 7}


def test_cuckoo_filter_forgets_what_is_removed():
    hashes = np.random.default_rng(1).integers(0, 2**63, 6000, "u8") * np.uint64(2)
    held = line_dedup.CuckooFilter(6000)
    held.add(hashes)
    assert held.contains(hashes).all() and not held.full
    held.remove(hashes[:3000])
    assert held.contains(hashes[3000:]).all() and held.contains(hashes[:3000]).mean() < 0.01


def test_repeated_strings_stay_where_they_occur_first(spark, odd_docs):
    texts, size = _texts(odd_docs), 60
    texts[8], texts[9], texts[10] = texts[8][:3000], texts[9][-2500:], texts[10][500:3100]
    texts |= {30: texts[8][100:190], 0: texts[8][700:800], 31: "unique start " + texts[8][50:700] + " and " + texts[8][650:900]}
    data = {key: text.encode() for key, text in texts.items()}
    first = {}
    for key in sorted(data):
        for k in range(len(data[key]) - size + 1):
            first.setdefault(data[key][k : k + size], (key, k))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: r["kept"] for r in repeated_passages.remove_repeats(docs, size, first_stays=True).collect()}
    for key, d in data.items():
        covered = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if first[d[k : k + size]] != (key, k):
                covered[k : k + size] = b"\1" * size
        assert got[key] == bytes(c for c, gone in zip(d, covered) if not gone), key
