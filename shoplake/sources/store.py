"""Versioned table folders: each write is a new complete version, readers take the newest.

Parquet has no MERGE, so a table updated by a stream is kept as versions
``<root>/v=<n>``; a version counts once its ``_SUCCESS`` marker exists, so a
reader never sees a half-written one and a rerun of version ``n`` replaces it.
Uses the Hadoop file system of the path, so it works on any cluster store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import scratch_path


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.create(p, True).close()


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (below ``before`` when given), or None."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    return spark.read.parquet(f"{root}/v={vs[-1]}") if vs else None


def write_version(df: DataFrame, root: str, version: int, partition_by: tuple[str, ...] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/v={version}")


def merge_by_key(spark: SparkSession, root: str, updates: DataFrame, key: str, version: int) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``root`` by ``key``: rows
    with a new key are inserted, rows with a present key replace it.

    The merge is an anti-join of the current version with the update keys plus
    the updates (copies of one key collapse to one row), written as ``version``;
    merging the same batch again gives the same table.
    """
    fresh = updates.dropDuplicates([key])
    current = latest(spark, root, before=version)
    merged = fresh if current is None else current.join(fresh.select(key), key, "left_anti").unionByName(fresh)
    write_version(merged, root, version)
    return spark.read.parquet(f"{root}/v={version}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from files that outlive any executor, and joins over
    them see sides that Spark may still split when one key is very frequent.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
