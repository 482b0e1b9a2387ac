"""Joins and checkpoints shared by the corpus operators."""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import new_run_dir, shared_work_dir

#: Most rows of narrow keys that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def cut(df: DataFrame) -> DataFrame:
    """The same rows, stored in the cluster's shared checkpoint folder."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def cut_afresh(df: DataFrame) -> DataFrame:
    """``cut`` for steps that join their own results.

    Spark estimates a join's size as the product of its sides, and a checkpoint keeps that estimate.
    Squared in each step, the number itself would soon fill the driver's memory. A frame of plain
    rows starts without an estimate; making the rows costs time, so this is for narrow frames.
    """
    spark = df.sparkSession
    return cut(DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark))


def release(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps that nothing refers to any more.

    It does so when the driver collects garbage, which a job with little work there rarely does.
    Frames refer to themselves in Python, so that they are collected there first. What the last
    query leaves can still be held for a moment after its end, so this is done twice.
    """
    for pause in (1, 0):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)


def hinted(keys: DataFrame) -> DataFrame:
    """``keys``, with a broadcast hint if they are few. They are counted, so store them before."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def unused(df: DataFrame, name: str) -> str:
    """The name, made longer until no column has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def on_workers(spark: SparkSession, make: Callable[..., Any], *parts: Any) -> Callable[[], Any]:
    """A function that gives ``make(*parts)`` in any task.

    The parts are broadcast, so they must be of bounded size. What is made of them stays in
    a Python worker for its later tasks.
    """
    shared = spark.sparkContext.broadcast({"parts": parts})

    def get() -> Any:
        held = shared.value
        if "made" not in held:
            held["made"] = make(*held["parts"])
        return held["made"]

    return get


def shared_file(spark: SparkSession, data: bytes) -> str:
    """The name under which ``SparkFiles.get`` finds a file of these bytes in any task.

    It is written to the cluster's shared folder; each machine fetches one copy of its own.
    """
    name = f"{uuid.uuid4().hex}.bin"
    path = f"{new_run_dir(spark, 'files')}/{name}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    for start in range(0, len(data), 1 << 23):
        out.write(bytearray(data[start : start + (1 << 23)]))
    out.close()
    spark.sparkContext.addFile(path)
    return name
