"""Tables stored in buckets, so that joins and sums by their key need no shuffle.

Rows are dealt to a fixed number of buckets by a hash of the key, one file each.
Tables with the same key and number of buckets fit together bucket by bucket. The
files are plain Parquet; how they are dealt stands in the session's catalog, where
a reader registers the folder once. The folder must be named alike by all
sessions that share a catalog.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _name(path: str) -> str:
    return "bucketed_" + hashlib.md5(path.encode()).hexdigest()


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new folder in ``buckets`` buckets by ``key``, and register it."""
    dealt = df.repartition(buckets, key)  # one task, and so one file, for every bucket
    dealt.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(_name(path))


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """Read a folder that ``write_bucketed`` wrote, in this session or another one."""
    name, quoted = _name(path), path.replace("\\", "\\\\").replace("'", "\\'")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    return spark.table(name)
