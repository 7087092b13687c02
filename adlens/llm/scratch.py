"""Intermediate tables written as Parquet into the shared work folder.

A written table cuts the lineage, so a lost executor never forces the text of
a whole corpus to be processed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adlens import session


_inside: ContextVar[list[Scratch] | None] = ContextVar("scratch tables of a step", default=None)


@contextmanager
def dropped_afterwards() -> Iterator[None]:
    """Remove the tables that operators write inside the block once it ends. Write the results elsewhere before."""
    token = _inside.set(made := [])
    try:
        yield
    finally:
        _inside.reset(token)
        for scratch in made:
            scratch.drop(*[path.rpartition("/")[2] for path in scratch.made])


class Scratch:
    """A folder of its own for the tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = session.workspace(spark, "llm", f"{job}-{uuid.uuid4().hex}")
        self.made: set[str] = set()
        if (step := _inside.get()) is not None:
            step.append(self)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written copy."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no result reads any more."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = f"{self.root}/{name}"
            if path in self.made:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self.made.remove(path)
