"""Rule-based quality filter, compiled from a threshold table into Spark projections.

All measures are built-in SQL functions over one row, so the filter runs where the table is scanned,
without a shuffle. A NULL text counts as empty. Every input row gives one output row; repeated keys
stay repeated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACE_CHARS = "' \\t\\n\\u000B\\u000C\\r'"
SPACE_CLASS = r"[\\x20\\x09-\\x0D]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que",
    "el", "los", "las", "y", "en", "por", "con", "para", "del", "se",
)


class Rule(NamedTuple):
    """A document passes if ``at_least <= measure <= at_most``; None leaves that side open."""

    measure: str
    at_least: float | None
    at_most: float | None


RULES = (
    Rule("mean_word_chars", 3, 10),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.3),
    Rule("repeated_word_share", None, 0.3),
    Rule("wordless_share", None, 0.2),
    Rule("upper_case_share", None, 0.3),
)

_RATIOS = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "wordless_share": "n_wordless / n_words",
    "upper_case_share": "n_upper / word_chars",
}


def _stop_word_list() -> str:
    return ", ".join(f"'{w}'" for w in STOP_WORDS)


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts behind the rules, one row per document.

    ``n_repeat_words`` counts the words that lie in a three-word window found at least twice in the
    text. Windows are compared by sorting one number each, a hash with the window's position in its
    low bits. Neighbours that agree in the hash are then compared word by word, so equal hashes of
    different windows don't count.
    """
    whole = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = whole.selectExpr(
        key,
        "_text",
        f"btrim(_text, {SPACE_CHARS}) AS _trimmed",
        f"filter(split(_text, '\\n'), l -> btrim(l, {SPACE_CHARS}) != '') AS _lines",
    ).selectExpr(
        key,
        "_text",
        "_lines",
        f"if(_trimmed = '', array(), split(_trimmed, '{SPACE_CLASS}+')) AS _words",
    )
    windows = split.selectExpr(
        "*", "CAST(size(_words) AS BIGINT) AS n_words", "length(bin(size(_words))) AS _bits"
    ).selectExpr(
        "*",
        """if(n_words < 3, CAST(array() AS ARRAY<BIGINT>), sort_array(transform(
               sequence(0, greatest(CAST(n_words AS INT), 3) - 3),
               i -> shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | i
           ))) AS _sorted""",
        "shiftleft(1L, _bits) - 1 AS _low",
    )
    same = """shiftright({a}, _bits) = shiftright({b}, _bits)
        AND _words[CAST({a} & _low AS INT)] = _words[CAST({b} & _low AS INT)]
        AND _words[CAST({a} & _low AS INT) + 1] = _words[CAST({b} & _low AS INT) + 1]
        AND _words[CAST({a} & _low AS INT) + 2] = _words[CAST({b} & _low AS INT) + 2]"""
    before, after = same.format(a="x", b="get(_sorted, j - 1)"), same.format(a="x", b="get(_sorted, j + 1)")
    repeated = windows.selectExpr(
        "*",
        f"""sort_array(transform(
               filter(_sorted, (x, j) -> coalesce({before}, false) OR coalesce({after}, false)),
               x -> x & _low)) AS _starts""",
    )
    return repeated.selectExpr(
        key,
        "n_words",
        f"CAST(length(_text) - regexp_count(_text, '{SPACE_CLASS}') AS BIGINT) AS word_chars",
        "CAST(regexp_count(_text, '[#*$%&|<>]') AS BIGINT) AS n_symbols",
        "CAST(size(_lines) AS BIGINT) AS n_lines",
        "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS n_dup_lines",
        """aggregate(_starts, named_struct('n', 0L, 'end', 0L),
               (a, s) -> named_struct('n', a.n + s + 3 - greatest(s, a.end), 'end', s + 3),
               a -> a.n) AS n_repeat_words""",
        f"CAST(size(filter(_words, w -> lower(w) IN ({_stop_word_list()}))) AS BIGINT) AS n_stop_words",
        r"CAST(size(filter(_words, w -> NOT w RLIKE '[\\p{L}\\p{N}]')) AS BIGINT) AS n_wordless",
        r"CAST(regexp_count(_text, '\\p{Lu}') AS BIGINT) AS n_upper",
    )


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names, in table order) and ``kept``.

    ``base_failed`` marks texts that are too short to judge or mostly repetition. A ratio without a
    divisor breaks no rule.
    """
    tests = []
    for rule in rules:
        ratio = F.expr(f"try_divide({_RATIOS[rule.measure].replace(' / ', ', ')})")
        broken = F.lit(False)
        if rule.at_least is not None:
            broken = broken | (ratio < rule.at_least)
        if rule.at_most is not None:
            broken = broken | (ratio > rule.at_most)
        tests.append(F.when(broken, F.lit(rule.measure)))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.array_compact(F.array(*tests)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
