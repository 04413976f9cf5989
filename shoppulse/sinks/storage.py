"""Partitioned Parquet tables on the cluster file system.

Writes replace whole partitions (dynamic partition overwrite), so writing the
same rows again leaves the same table. File-system calls go through Hadoop's
FileSystem API on the driver and only touch metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The batch number of compacted rows. No micro-batch has it, so one that runs again finds
# these rows as stored before it and cannot overwrite them.
COMPACTED_BATCH = -1


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def file_states(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """(path, size, time) of every file below ``paths``."""
    out = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            out.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return sorted(out)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging or superseded pieces)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are.

    Rows are dealt out by partition first, so that each gets few files. Adaptive execution
    splits large partitions over several tasks.
    """
    (
        df.hint("rebalance", *[F.col(name) for name in partition_cols]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def first_batch(spark: SparkSession, checkpoint_path: str, *tables: DataFrame) -> int:
    """The number under which ``tables`` store batch 0 of a stream's checkpoint.

    A new checkpoint counts its batches from 0 again. Were they stored under those
    numbers, they would overwrite what is there, so they are numbered on from the
    highest one stored. An empty folder in the checkpoint notes the number for
    restarts.
    """
    note = "first-batch-"
    names = list_dirs(spark, checkpoint_path)
    noted = [int(name[len(note):]) for name in names if name.startswith(note)]
    if noted:
        return noted[0]
    if "offsets" in names:  # started before numbers were noted
        return 0
    highest = [table.agg(F.max("batch_id")).first()[0] for table in tables]
    first = 1 + max((n for n in highest if n is not None), default=COMPACTED_BATCH)
    make_dir(spark, f"{checkpoint_path}/{note}{first}")
    return first


def read_folders(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """Like :func:`read_table`, but lists and reads only these partition folders."""
    present = [f"{path}/{folder}" for folder in folders if exists(spark, f"{path}/{folder}")]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*present)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema; empty if absent.

    The schema names the partition columns too, so a stored hour such as '09'
    or a date partition keeps its declared type.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)
