"""Reading the text tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from epistrata.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks that read its part, not the whole job.
    """
    path = new_work_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once_per_process(spark: SparkSession, make: Callable[[Any], Any], data: Any) -> Callable[[], Any]:
    """A function for executors that returns ``make(data)``, built at the first call in a process.

    ``data`` is broadcast, so it must be small and plain: a file's bytes, a list of weights.
    """
    shared = spark.sparkContext.broadcast({"data": data})

    def get() -> Any:
        held = shared.value
        if "made" not in held:
            held["made"] = make(held["data"])
        return held["made"]

    return get
