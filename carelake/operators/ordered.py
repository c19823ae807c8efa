"""Applying requests in order, one key at a time.

Some rules are sequential by nature: whether a payment is accepted depends on
the balance left by the payments accepted before it; whether a status change
is legal depends on the state left by earlier changes. Such a fold cannot be
written as a window aggregate.

``fold_in_order`` hash-partitions the rows by key, sorts each partition by
key and order, and streams the sorted rows through a small state machine in
Arrow batches. A key's rows are never gathered into one array: a key with
very many rows makes one task longer, but memory stays at one batch. All
joins and rule checks that do not depend on order run before, in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carelake.session import ship_library

Step = Callable[[Any, dict], tuple[Any, dict]]
Init = Callable[[dict], Any]


def fold_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    init: Init,
    step: Step,
    out_schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``step(state, row) -> (state, output row)`` over each key's rows in order.

    ``init(first_row)`` builds the state when a new key starts. Output rows
    are dicts with the fields of ``out_schema``.
    """
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        for pdf in batches:
            out: list[dict] = []
            for row in pdf.to_dict("records"):
                k = row[key]
                if k != current:
                    current = k
                    state = init(row)
                state, emitted = step(state, row)
                out.append(emitted)
            yield pd.DataFrame(out, columns=names)

    ship_library(df.sparkSession)
    shuffled = df.repartition(partitions, key) if partitions else df.repartition(key)
    ordered = shuffled.sortWithinPartitions(key, *order)
    return ordered.mapInPandas(run, out_schema)
