"""Tokenizing, packing, archives, rules, fingerprints and toxicity, on made-up texts."""

from __future__ import annotations

import gzip
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dqimpact.llm import byte_pair, fingerprints, packing, quality_rules, token_counts, toxicity, warc


def test_byte_pairs_equal_the_library_and_decode(odd_docs, no_docs):
    import tiktoken

    path = byte_pair.default_rank_file()
    known = tiktoken.Encoding(
        "known", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=byte_pair.load_ranks(path), special_tokens={}
    )
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in byte_pair.decode(byte_pair.encode(odd_docs, path), path).collect():
        text = texts[row["doc_id"]]
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert byte_pair.encode(no_docs, path).count() == 0


def test_spliced_token_counts_equal_whole_texts(odd_docs):
    from sentencepiece import SentencePieceProcessor

    path = token_counts.default_model_file()
    model = SentencePieceProcessor(model_file=path)
    texts = [r["text"] or "" for r in odd_docs.collect()] + ["x" * 900 + " y", "a  b   c " * 90]
    texts = [t[:20_000] for t in texts]
    assert token_counts.PieceCounter(path, 200, 20).count(texts) == [len(model.encode(t)) for t in texts]
    assert token_counts.count_tokens(odd_docs, path).where("doc_id = 1").first()["n_tokens"] == 0


def test_packing_places_every_token_once(odd_docs):
    pieces = packing.tokenize(odd_docs, packing.default_tokenizer_file()).drop("ids")
    rows = packing.pack(pieces, ["doc_id", "piece"]).collect()
    used, ends = defaultdict(list), Counter()
    for row in rows:
        used[row["sequence_id"]].append((row["offset"], row["length"]))
        ends[row["doc_id"]] += row["length"]
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert places[0][0] == 0 and sum(places[-1]) <= 1024
    assert len(ends) == 13 and ends[1] == 1
    assert len(used) <= -(-sum(ends.values()) // 1024) + 1


def test_plan_uses_all_pieces_with_little_waste():
    lengths = Counter(random.Random(2).choices(range(1, 400), k=3000))
    plan = packing.plan_sequences(lengths)
    used = Counter()
    for filling, copies in plan:
        assert sum(filling) <= 1024
        for n in filling:
            used[n] += copies
    assert used == lengths
    assert sum(copies for _, copies in plan) <= sum(n * k for n, k in lengths.items()) // 1024 + 2


def test_two_short_pieces_fill_a_room_better_than_one_longer():
    lengths = {400: 2, 399: 2, 398: 2, 397: 2, 312: 16}
    assert sum(copies for _, copies in packing.plan_sequences(lengths)) == 8


def test_no_filling_wastes_less():
    draw = random.Random(5)
    for _ in range(200):
        left = Counter(draw.choices(range(3, 60), k=9))
        room = draw.randrange(1, 150)
        sums = {0}
        for n in left.elements():
            sums |= {s + n for s in sums if s + n <= room}
        filling = packing.complete(left, room)
        assert sum(filling) == max(sums) and not Counter(filling) - left


def test_short_pieces_are_spared_for_later_sequences():
    lengths = Counter(random.Random(1).choices(range(200, 500), k=20_000))
    assert sum(copies for _, copies in packing.plan_sequences(lengths)) < 7200


def fewest_sequences(lengths, capacity):
    """By a table over all subsets: sequences opened, and tokens in the last one."""
    best = [(0, capacity)] + [(len(lengths) + 1, 0)] * (2 ** len(lengths) - 1)
    for chosen, (opened, used) in enumerate(best):
        for i, n in enumerate(lengths):
            if not chosen >> i & 1:
                longer = (opened, used + n) if used + n <= capacity else (opened + 1, n)
                best[chosen | 1 << i] = min(best[chosen | 1 << i], longer)
    return best[-1][0]


def test_plans_of_few_pieces_have_the_fewest_sequences():
    draw = random.Random(8)
    sets = [[178, 252, 255, 336, 368, 396, 408, 415, 433, 437, 441]]
    sets += [[draw.randint(low, high) for _ in range(9)] for low, high in [(1, 1024), (150, 450), (250, 600)] * 20]
    for lengths in sets:
        plan = packing.plan_sequences(Counter(lengths))
        assert sorted(n for filling, copies in plan for n in filling * copies) == sorted(lengths)
        assert sum(copies for _, copies in plan) == fewest_sequences(lengths, 1024)
    assert packing.plan_sequences({}) == []


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type:{kind}", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # made-up records
    info = record("warcinfo", b"software: none\r\n", "Content-Type: application/warc-fields")
    page = record(
        "response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>a</p>", "WARC-Target-URI: http://a/",
        "Content-Type: application/http; msgtype=response",
    )
    whole, cut = tmp_path / "whole.warc.gz", tmp_path / "cut.warc.gz"
    whole.write_bytes(gzip.compress(info + page))
    files = spark.createDataFrame([(str(whole),)], "file string")
    got = warc.read_archives(warc.normalise(files, str(tmp_path / "out"))).collect()
    assert [(r["type"], r["url"], r["bytes"], bytes(r["payload"])) for r in got] == [
        ("warcinfo", None, None, b"software: none\r\n"), ("response", "http://a/", 8, b"<p>a</p>")
    ]
    for packed in (gzip.compress(info + page[:40]), gzip.compress(info + page[:-12]), gzip.compress(info + page)[:-20]):
        cut.write_bytes(packed)
        with pytest.raises(Exception, match="cut.warc.gz ends within the record"):
            warc.normalise(spark.createDataFrame([(str(cut),)], "file string"), str(tmp_path / "out")).collect()


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "u", ""), (5, "u", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {int(r["key"]): r for r in warc.read_archives(warc.archive_pages(table, "2024-01-01T00:00:00Z")).collect()}
    assert {k: (r["type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None)
    }
    assert got[2]["payload"] == "<p>é</p>".encode() and got[1]["digest"] == got[2]["digest"] and got[1]["bytes"] == 9
    assert warc.read_archives(warc.archive_pages(table.limit(0), "2024-01-01T00:00:00Z")).count() == 0


def test_quality_rules(spark, odd_docs):
    good = " ".join(f"the word{chr(97 + n % 26)}{chr(97 + n // 26)} of" for n in range(40))
    more = spark.createDataFrame([(20, good), (21, good.replace(" of", " of###"))], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in quality_rules.judge(quality_rules.measure_texts(odd_docs.drop("n_lines").union(more))).collect()}
    assert rows[1]["n_words"] == rows[2]["n_words"] == rows[3]["n_words"] == 0 and rows[1]["base_failed"]
    assert rows[7]["n_dup_lines"] == 1 and rows[12]["n_repeat_words"] == 500
    assert rows[20]["kept"] and rows[21]["failed_rules"] == ["symbols_per_word"]


def test_fingerprints(spark, odd_docs):
    sketched = fingerprints.with_sketch(odd_docs.fillna("", ["text"]), "text", "sketch")
    rows = fingerprints.with_next(sketched, "doc_id", ["text", "sketch"], 3).withColumn(
        "near", fingerprints.resemblance("sketch", "next_sketch")
    )
    got = {r["doc_id"]: r for r in rows.collect()}
    texts = {key: r["text"] for key, r in got.items()}
    assert {key: r["next_text"] for key, r in got.items()} == {key: texts[key % 13 + 1] for key in texts}
    assert got[1]["near"] == 1 and got[8]["near"] > 0.95 and got[4]["near"] == 0
    assert got[8]["sketch"] == got[10]["sketch"]


def test_short_near_copies_are_told_by_their_fingerprints(spark):
    draw, rows = random.Random(6), []
    for _ in range(200):
        words = [f"w{draw.randrange(10_000)}" for _ in range(draw.randrange(15, 44))]
        shared, size = len(words) - 6, len(words) - 4  # five-word shingles, two of them changed
        rows.append((" ".join(words), " ".join([*words[:-2], "new", "end"]), shared / (size + 2)))
    table = spark.createDataFrame(rows, "a string, b string, exact double")
    sketched = fingerprints.with_sketch(fingerprints.with_sketch(table, "a", "sa"), "b", "sb")
    got = sketched.select("exact", fingerprints.resemblance("sa", "sb").alias("near")).collect()
    assert sum(abs(r["near"] - r["exact"]) for r in got) / len(got) < 0.15
    assert sum(r["near"] == 0 for r in got) <= 2


def test_toxicity_is_learned_and_found(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("na", "po", "ri", "su", "ta")]
    docs, labels = [], []
    for key in range(600):
        text = draw.choices(words, k=60)
        toxic = key % 4 == 0
        if toxic:  # made-up insults
            text[20:20] = draw.choices(["vilewort", "foulwort"], k=3)
        docs.append((key, " ".join(text)))
        labels.append((key, int(toxic)))
    docs = spark.createDataFrame([*docs, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where("doc_id < 400"))
    scored = [r for r in toxicity.score(docs, model).collect() if r["doc_id"] is None or r["doc_id"] >= 400]
    assert all((r["score"] >= 0.5) == (r["doc_id"] is not None and r["doc_id"] % 4 == 0) for r in scored)
    assert all(r["passages"][0]["first_word"] == 20 for r in scored if r["score"] >= 0.5)
    untrained = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs, untrained).where("score > 0.01").count() == 0


def test_maximal_segments():
    found = toxicity.maximal_segments([(0, 4.0), (2, 3.0), (30, 5.0), (31, 1.0)], -1.0)
    assert found == [(0, 2, pytest.approx(6.0)), (30, 31, pytest.approx(6.0))]
    assert toxicity.maximal_segments([], -1.0) == []


def test_only_white_space_is_trimmed(spark):
    texts = ["for x y for x y", "f one two f", "\fone two\f", "\x0bof\nf\n off \nf", "f", "\f"]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.measure_texts(table).collect()}
    for key, text in enumerate(texts):
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + n for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (got[key]["n_words"], got[key]["n_repeat_words"], got[key]["n_dup_lines"]) == (
            len(words), len(inside), len(lines) - len({*lines}))
    pairs = spark.createDataFrame([("f a b c d f", "a b c d"), ("\fa b c d e\f", "a b c d e")], "a string, b string")
    sketched = fingerprints.with_sketch(fingerprints.with_sketch(pairs, "a", "sa"), "b", "sb")
    assert [r[0] for r in sketched.select(fingerprints.resemblance("sa", "sb")).collect()] == [0, 1]


def test_packed_ids_equal_the_library(odd_docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer_file()
    known = Tokenizer.from_file(path)
    ids = defaultdict(list)
    for row in packing.tokenize(odd_docs, path).orderBy("doc_id", "piece").collect():
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for row in odd_docs.collect():
        assert ids[row["doc_id"]] == [*known.encode(row["text"] or "", add_special_tokens=False).ids, 2]
