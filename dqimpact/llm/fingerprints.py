"""Threshold-scaled fingerprints: every shingle hash below a fixed fraction of the hash range.

The fingerprint of a text is a sample of its five-word shingles that depends on the shingles alone.
Fingerprints of parts can be merged by union, and a short text can be looked for in a much longer one.
All of it is built-in SQL functions. NULL counts as an empty text; a text of fewer than five words is one
shingle. A fingerprint that would be empty keeps its smallest hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 2  # with fewer hashes, texts of a few dozen words are compared mostly by chance

_SPACES = "' \\t\\n\\u000B\\u000C\\r'"
_HASH_BITS = 48


def with_sketch(rows: DataFrame, text: str, name: str, fraction: float = KEPT_FRACTION) -> DataFrame:
    """Add ``name``: the sorted distinct kept hashes of ``text``."""
    words = f"split(btrim({text}, {_SPACES}), '[\\\\x20\\\\x09-\\\\x0D]+')"
    hashed = "xxhash64(" + ", ".join(f"_words[i + {k}]" for k in range(SHINGLE_WORDS)) + ")"
    limit = int(fraction * 2**_HASH_BITS)
    return (
        rows.selectExpr("*", f"{words} AS _words")
        .selectExpr(
            "*",
            f"""if(size(_words) < {SHINGLE_WORDS},
                   array(shiftrightunsigned(xxhash64(array_join(_words, ' ')), {64 - _HASH_BITS})),
                   transform(sequence(0, greatest(size(_words), {SHINGLE_WORDS}) - {SHINGLE_WORDS}),
                             i -> shiftrightunsigned({hashed}, {64 - _HASH_BITS}))) AS _hashes""",
        )
        .selectExpr("*", f"array_sort(array_distinct(filter(_hashes, h -> h < {limit}L))) AS _kept")
        .withColumn(name, F.expr("if(size(_kept) = 0, array(array_min(_hashes)), _kept)"))
        .drop("_words", "_hashes", "_kept")
    )


def as_text(sketch: str) -> Column:
    """A sketch as a string of fixed-width hexadecimal hashes."""
    return F.expr(f"array_join(transform({sketch}, h -> lpad(hex(h), {_HASH_BITS // 4}, '0')), '')")


def resemblance(a: str, b: str) -> Column:
    """Estimated share of common shingles among all shingles of two texts."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def containment(part: str, whole: str) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has, too."""
    return F.size(F.array_intersect(part, whole)) / F.size(part)


def with_next(docs: DataFrame, key: str, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next greater key, after the last the first.

    The rows are dealt into ``ranges`` key ranges of about equal size. The first row of each range is
    also sent to the range before, so no row needs a sort of the whole table in one task. Rows with
    equal keys follow each other in an order that their values fix; NULL keys come first.
    """
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.select(F.percentile_approx(key, shares, 10 * ranges)).first()[0] if shares else []
    cut_list = ", ".join(f"{c}L" for c in sorted(set(cuts or [])))
    place = F.expr(f"size(filter(CAST(array({cut_list}) AS ARRAY<BIGINT>), c -> c < `{key}`))")
    placed = docs.select("*", F.greatest(place, F.lit(0)).alias("_range"), F.lit(False).alias("_sent"))
    firsts = sorted((r[1], r[0]) for r in placed.groupBy("_range").agg(F.min(key)).collect() if r[1] is not None)
    if firsts:
        before = F.create_map(*[F.lit(v) for k, (first, _) in enumerate(firsts) for v in (first, firsts[k - 1][1])])
        sent = docs.where(F.col(key).isin([first for first, _ in firsts]))
        placed = placed.unionByName(
            sent.select("*", before[F.col(key)].alias("_range"), F.lit(True).alias("_sent"))
        )
    order = Window.partitionBy("_range").orderBy("_sent", F.asc_nulls_first(key), F.xxhash64(*columns))
    nexts = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select("*", *nexts).where(~F.col("_sent")).drop("_range", "_sent")
