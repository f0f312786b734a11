"""Tables written to the folder all executors share, to cut lineage between steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripcast.settings import shared_dir


# Tables to delete at the end of each open block of :func:`passing_tables`, innermost last.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are stored within the block when it ends, but for lasting ones.

    Nothing that is read afterwards may depend on them.
    """
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return it as read back.

    Every call takes a new folder, so a rerun never meets an earlier run's
    files, and an executor lost later costs no recomputation. A ``lasting`` table
    outlives the innermost block of :func:`passing_tables`.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tripcast-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    scopes = _passing[:-1] if lasting else _passing
    if scopes:
        scopes[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
