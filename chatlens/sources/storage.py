"""Where jobs keep state that must survive lost executors."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a local session without one gets
    a fresh private folder; a cluster session must name a shared folder in
    ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="chatlens-checkpoints-")
    sc.setCheckpointDir(os.path.join(folder, "rounds"))
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job, inside the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_folder`` gave to this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a fresh folder and read back: for jobs that read a costly result several times."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
