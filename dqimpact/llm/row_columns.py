"""Compute columns in Python while all other columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dqimpact.llm.worker_memory import releasing

_TYPES = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "double": pa.float64()}


def with_computed(
    rows: DataFrame, read: list[str], compute: Callable[..., list[list]], new: dict[str, str], drop: tuple[str, ...] = ()
) -> DataFrame:
    """Replace or add the ``new`` columns (name and type: string, binary, long or double).

    ``compute`` gets a batch's values of the columns in ``read``, a list each, and returns a list for each
    new column.
    """
    passed = [c for c in rows.columns if c not in new and c not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(*[batch.column(c).to_pylist() for c in read])
            columns = [batch.column(c) for c in passed]
            columns += [pa.array(values, _TYPES[kind]) for values, kind in zip(made, new.values())]
            yield pa.RecordBatch.from_arrays(columns, names=[*passed, *new])

    schema = rows.select(*[f"`{c}`" for c in passed]).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(releasing(run), schema)
