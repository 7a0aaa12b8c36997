"""Pack tokenized documents into as few fixed-length sequences as possible.

How many pieces there are of each length is a small table however large the corpus, so the packing is
planned on it alone. First, plans are made by best fit: a sequence is built around the longest piece
left, and the lengths that complete it with the least waste are used as often as the counts allow. If the
shortest of these plans may still be too long, a branch-and-bound search starts from it. It tries the
undominated ways to complete a sequence around its longest piece, and leaves a branch that wastes too much to
beat the best plan so far. The search stops at a proven optimum or after ``SEARCH_STEPS`` fillings; all
pieces are packed either way. Spark numbers the pieces of each length and gives every number its
place in the plan.

NULL texts count as empty, which leaves only the end token. Pieces of rows with equal keys are packed
like any others.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqimpact.llm.byte_level import load_encoding
from dqimpact.llm.worker_memory import releasing
from dqimpact.session import new_output_dir

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SEARCH_STEPS = 20_000

Filling = tuple[int, ...]


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key``, ``piece``, ``start``, ``length`` and ``ids``.

    A longer document is cut so that all pieces but the first are full. ``ids`` are little-endian
    unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, end = load_encoding(tokenizer_file), np.array([end_token], "<u4")
        for batch in batches:
            rows = []
            for doc, text in zip(batch[key], batch["_text"]):
                numbers = encoding.encode_to_numpy(text, allowed_special="all")
                ids = np.concatenate([numbers, end]).astype("<u4").tobytes()
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [
                    (doc, n, a, b - a, ids[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids"])

    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(releasing(run), f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


def _reachable(left: Counter[int], room: int) -> tuple[list[int], list[int]]:
    """Lengths of up to ``room``, and sums that they reach: bit s of number k is set if some of the k shortest add up to s."""
    lengths = sorted(n for n, count in left.items() if count > 0 and 0 < n <= room)
    within = (1 << (room + 1)) - 1
    sums = [1]
    for n in lengths:
        reached, copies, step = sums[-1], min(left[n], room // n), 1
        while copies:
            step = min(step, copies)
            reached |= (reached << (step * n)) & within
            copies -= step
            step *= 2
        sums.append(reached)
    return lengths, sums


def complete(left: Counter[int], room: int, spare: int = 0) -> Filling:
    """Lengths from ``left`` that fill ``room`` with the least waste, longer pieces first.

    With ``spare``, longer pieces may waste up to so many tokens more, which saves short pieces.
    """
    lengths, sums = _reachable(left, room)
    filling: list[int] = []
    rest = sums.pop().bit_length() - 1
    while rest and lengths:
        n, shorter = lengths.pop(), sums.pop()
        for copies in range(min(left[n], rest // n), -1, -1):
            after = rest - copies * n
            if (shorter & ((1 << (after + 1)) - 1)) >> max(after - spare, 0):
                break
        filling += [n] * copies
        rest = after
    return tuple(filling)


def _dominated(filling: Filling, waste: int, left: Counter[int]) -> bool:
    """Whether one piece left over could take the place of a shorter one, or of several, in ``filling``."""
    used = Counter(filling)
    spare = sum(1 << n for n, count in left.items() if count > used[n])
    single, several = 0, 0
    for n in filling:
        several |= (single | several) << n
        single |= 1 << n
    return any((several << w | (single << w if w else 0)) & spare for w in range(waste + 1))


def undominated(left: Counter[int], room: int, max_waste: int) -> Iterator[tuple[Filling, int] | None]:
    """Fillings of ``room`` that waste at most ``max_waste`` tokens, and their waste, the least waste first.

    A filling is left out if another one holds the same or more and leaves pieces that are easier to
    place. None stands for one left out, so that a caller can count the work.
    """
    lengths, sums = _reachable(left, room)
    for waste in range(min(max_waste, room) + 1):
        if not sums[-1] >> (room - waste) & 1:
            continue
        open_ends = [(len(lengths), room - waste, ())]
        while open_ends:
            k, rest, filling = open_ends.pop()
            if rest == 0:
                yield None if _dominated(filling, waste, left) else (filling, waste)
                continue
            n = lengths[k - 1]
            for copies in range(min(left[n], rest // n) + 1):  # the last one added is followed first
                if sums[k - 1] >> (rest - copies * n) & 1:
                    open_ends.append((k - 1, rest - copies * n, filling + (n,) * copies))


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    Pieces longer than half a sequence never share one. For each least length, the room that they leave
    to pieces of at least that length is set against what those need.
    """
    bound = 0
    for least in {0, *(n for n in counts if 2 * n <= capacity)}:
        long = [(n, c) for n, c in counts.items() if 2 * n > capacity]
        room = sum((capacity - n) * c for n, c in long if n + least <= capacity)
        need = sum(n * c for n, c in counts.items() if least <= n and 2 * n <= capacity)
        bound = max(bound, sum(c for _, c in long) + max(0, -((room - need) // capacity)))
    return bound


def _plan(counts: dict[int, int], capacity: int, spare: int) -> list[tuple[Filling, int]]:
    left, plan = Counter(counts), []
    for longest in sorted(counts, reverse=True):
        while left[longest] > 0:
            left[longest] -= 1
            filling = (longest, *complete(left, capacity - longest, spare))
            left[longest] += 1
            copies = min(left[n] // used for n, used in Counter(filling).items())
            for n in filling:
                left[n] -= copies
            plan.append((filling, copies))
    return plan


def _size(plan: list[tuple[Filling, int]]) -> int:
    return sum(copies for _, copies in plan)


def improve(
    plan: list[tuple[Filling, int]], counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS
) -> list[tuple[Filling, int]]:
    """A plan with the fewest sequences, by branch and bound from ``plan``, or the best found in ``steps`` fillings.

    Each branch completes a sequence around the longest piece left, once or as often as the counts
    allow. It ends when it has wasted more than a plan with one sequence fewer than the best can waste.
    """
    goal, total = fewest_possible(counts, capacity), sum(n * count for n, count in counts.items())
    seen: dict[frozenset, int] = {}

    def branches(left: Counter[int], wasted: int) -> Iterator[tuple[Filling, int, int] | None]:
        longest = max(left)
        others = left - Counter([longest])
        allowed = (_size(plan) - 1) * capacity - total - wasted
        for found in undominated(others, capacity - longest, allowed):
            if found is None:
                yield None
                continue
            filling, waste = (longest, *found[0]), found[1]
            most = min(left[n] // used for n, used in Counter(filling).items())
            for copies in {most: 0, 1: 0}:
                yield filling, copies, waste * copies

    start = Counter({n: count for n, count in counts.items() if count})
    path: list[tuple[Filling, int]] = []
    stack = [(start, 0, branches(start, 0))] if start else []
    while stack and steps and _size(plan) > goal:
        left, wasted, options = stack[-1]
        option = next(options, False)
        steps -= 1
        if option is False:
            stack.pop()
            del path[-1:]
        elif option:
            filling, copies, waste = option
            after = left - Counter({n: used * copies for n, used in Counter(filling).items()})
            if wasted + waste > (_size(plan) - 1) * capacity - total:
                continue
            if not after:
                plan = [*path, (filling, copies)]
                continue
            state = frozenset(after.items())
            if seen.get(state, wasted + waste + 1) > wasted + waste:
                seen[state] = wasted + waste
                path.append((filling, copies))
                stack.append((after, wasted + waste, branches(after, wasted + waste)))
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[Filling, int]]:
    """Fillings, longest piece first, and how many sequences get each.

    Filling each sequence as well as possible can use up short pieces that later ones need. So plans
    that spare them are made, too. The search for a better plan starts from the one with the fewest sequences.
    """
    plans = (_plan(counts, capacity, spare) for spare in (0, capacity // 128, capacity // 32, capacity // 8))
    return improve(min(plans, key=_size), counts, capacity)


def _places(plan: list[tuple[Filling, int]]) -> np.ndarray:
    """Rows of (length, first number, sequence of that number, offset), sorted."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for filling, copies in plan:
        offset = 0
        for n in filling:
            rows.append((n, used[n], sequence, offset))
            used[n] += copies
            offset += n
        sequence += copies
    return np.array(sorted(rows), "i8").reshape(-1, 4)


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    ``order`` names the columns that tell pieces apart. The pieces are first written to the shared
    folder, so that all steps see the same rows.
    """
    spark, path = pieces.sparkSession, new_output_dir(pieces.sparkSession, "pieces")
    pieces.write.parquet(path)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    saved = spark.read.parquet(path).withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = saved.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    columns = pieces.columns
    within = Window.partitionBy("length", "_part").orderBy(*order)
    numbered = saved.withColumn("_number", F.row_number().over(within) - 1).join(first, ["length", "_part"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = places[:, 0] * 2**44 + places[:, 1]
        for batch in batches:
            number = batch["_first"] + batch["_number"]
            at = places[np.searchsorted(starts, batch["length"] * 2**44 + number, "right") - 1]
            yield batch[columns].assign(sequence_id=at[:, 2] + number - at[:, 1], offset=at[:, 3])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(releasing(run), f"{fields}, sequence_id bigint, offset bigint")


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
