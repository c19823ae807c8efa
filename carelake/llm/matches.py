"""Positions of pattern matches in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches whose positions are summed up together.
_RUN = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _starts(hits: Column, gaps: Column) -> Column:
    """Where each match starts, from the lengths of the matches and of the gaps before them.

    Positions are summed in runs, since adding to an array copies it: so the time
    for a text with very many matches stays nearly linear.
    """
    n = F.size(hits)
    runs = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / _RUN).cast("int")), lambda r: F.sequence(r * _RUN, F.least(r * _RUN + _RUN, n) - 1))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    add = lambda a, gap, size: F.struct((a.at + gap + size).alias("at"), F.array_append(a.starts, a.at + gap).alias("starts"))
    summed = F.transform(runs, lambda run: F.aggregate(run, nothing, lambda a, i: add(a, F.length(gaps[i]), F.length(hits[i]))))

    def shifted(parts: Column) -> Column:
        before = F.aggregate(parts, nothing, lambda a, part: add(a, F.lit(0), part.at)).starts
        return F.flatten(F.zip_with(parts, before, lambda part, shift: F.transform(part.starts, lambda s: s + shift)))

    return let(summed, shifted)


def matches(text: Column, pattern: Column, body: Callable[[Column, Column, Column], Column]) -> Column:
    """``body`` of all non-overlapping matches, the gaps around them, and where each match starts; null without any."""
    found = lambda hits, gaps: let(_starts(hits, gaps), lambda starts: body(hits, gaps, starts))
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, let(F.split(text, pattern, -1), lambda gaps: found(hits, gaps))))
