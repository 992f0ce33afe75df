"""Files that tasks write and read themselves, in the folder the cluster shares.

Spark's sinks write tables; packed token files, hash arrays and web archives are plain binary files.
They live below the session's checkpoint folder and are reached through ``pyarrow.fs``, which opens
local paths, HDFS and object stores by URI. Every attempt of a task writes under a name of its own
and hands that name on as a row, so a repeated or speculative attempt leaves at worst an unread file.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import scratch_path


def shared_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder in shared storage for one run of one job."""
    return scratch_path(spark, name)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else uri
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """``(uri, filesystem, path)`` of a file that no other task attempt writes."""
    system, path = resolve(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system, f"{path}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back: later steps neither recompute it nor
    depend on the executors that made it."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
