"""Loading the clinic tables with their declared schemas.

``Tables`` is the one handle every report takes. It reads each table lazily
from a folder of Parquet files (``<root>/<name>.parquet``) or serves
DataFrames handed to it directly, as unit tests do. Resent rows are removed
by ``unique``: for the tables that may carry copies, rows with the same key
are identical, so keeping any one of them is exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources.schemas import KEYS, REPLAYED, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def _plain(dt: T.DataType) -> str:
    """Type text without nullability, for comparing a file with a declaration."""
    return dt.simpleString()


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    want = [(f.name, _plain(f.dataType)) for f in declared.fields]
    got = [(f.name, _plain(f.dataType)) for f in found.fields]
    if want != got:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(f"{name}: expected {missing or want}, found {extra or got}")


class Tables:
    """Named access to the clinic tables of one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        strict: bool = False,
        clean: Iterable[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.strict = strict
        self.clean = frozenset(clean)  # tables known to hold no copies
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no folder to read {name} from")
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """The table as stored, read with its declared schema."""
        if name in self._frames:
            return self._frames[name]
        schema = SCHEMAS.get(name)
        if schema is None:
            df = self.spark.read.parquet(self.path(name))
        else:
            if self.strict:
                check_schema(name, self.spark.read.parquet(self.path(name)).schema, schema)
            df = self.spark.read.schema(schema).parquet(self.path(name))
        self._frames[name] = df
        return df

    __getitem__ = read

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS or name in self._frames:
            return self.read(name)
        raise AttributeError(name)

    def unique(self, name: str, where=None) -> DataFrame:
        """The table with resent copies removed (one row per key).

        ``where`` filters rows first: copies are identical, so filtering before
        de-duplication gives the same rows and lets the filter reach the scan.
        """
        df = self.read(name)
        if where is not None:
            df = df.where(where)
        if name not in self.clean and (name in REPLAYED or name not in SCHEMAS):
            return df.dropDuplicates([KEYS.get(name, df.columns[0])])
        return df

    def dim(self, name: str, *cols: str) -> DataFrame:
        """A dimension table (projected to ``cols``); Spark broadcasts it if its size allows."""
        df = self.read(name)
        return df.select(*cols) if cols else df

    def with_frames(self, **frames: DataFrame) -> Tables:
        """A copy of this handle with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.strict, self.clean - frames.keys())


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet rows below ``path``, or None if none were written there yet.

    A folder without data files, as a stopped first write leaves it, counts as
    not written. Every other error is raised: storage that fails for a moment
    must not look like an empty history.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load(spark: SparkSession, root: str, strict: bool = False) -> Tables:
    return Tables(spark, root, strict=strict)
