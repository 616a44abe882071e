"""Helpers for folders and JSON descriptor files, using the same Hadoop FileSystem as Spark."""

from __future__ import annotations

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from hexmeter.session import make_unique_name


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder recursively, returning 0 if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    return (
        file_system.getContentSummary(path).getFileCount()
        if file_system.exists(path)
        else 0
    )


def create(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def names_backwards(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names that start with a digit, in descending order; empty if the folder doesn't exist."""
    file_system, path = _get_fs_and_path(
        spark, re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder) + "/[0-9]*"
    )
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    if not paths:
        return []
    # Fetch all paths as one string in a single Py4J call. Each path is followed by a comma or a closing brace.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        (
            entry[:-1]
            for entry in listing.split(f"{paths[0].getParent().toString()}/")[1:]
        ),
        reverse=True,
    )


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a JSON descriptor atomically, without overwriting an existing file."""
    file_system, path = _get_fs_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/.{make_unique_name('draft')}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def read_json(spark: SparkSession, location: str) -> Any:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
