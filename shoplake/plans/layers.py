"""Warehouse layers shared by many jobs, materialized once per session.

Parsing JSON is the expensive step of every job. Like a streaming warehouse
that writes cleaned topics and dimension tables once for all consumers, these
layers are written as Parquet under the session's checkpoint folder the first
time a job needs them and scanned by every later job over the same input
files. A layer is rebuilt when its input files change.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import scratch_path
from shoplake.sources import store
from shoplake.sources.tables import table_path

_LOCK = threading.RLock()
_BUILT: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, root: str, inputs: tuple[str, ...]) -> tuple:
    """Path, size and modification time of every data file, from the file system that holds them."""
    marks = []
    for name in inputs:
        fs, path = store.file_system(spark, table_path(root, name))
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            marks.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(marks))


def layer(spark: SparkSession, root: str, name: str, inputs: tuple[str, ...],
          build: Callable[[], DataFrame], params: tuple = ()) -> DataFrame:
    """The layer ``name`` over ``root``'s ``inputs``, built by ``build`` if needed."""
    key = (spark.sparkContext.applicationId, root, name, params,
           _fingerprint(spark, root, inputs))
    with _LOCK:
        path = _BUILT.get(key)
        if path is None or not store.exists(spark, os.path.join(path, "_SUCCESS")):
            path = scratch_path(spark, f"layer-{name}")
            build().write.mode("errorifexists").parquet(path)
            _BUILT[key] = path
    return spark.read.parquet(path)
