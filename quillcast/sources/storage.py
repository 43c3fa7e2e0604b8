"""Lightweight file system helpers for local, HDFS and object store paths."""

from __future__ import annotations

import json
import os
from contextlib import closing, suppress

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. As in Spark, a path without a scheme uses the cluster's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local POSIX path, or None if the file system is not accessible through POSIX calls."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count_matches(spark: SparkSession, path: str, pattern: str) -> int:
    """Count the directory entries whose names match the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return len(file_system.globStatus(hadoop_path.suffix(f"/{pattern}")) or ())


def require_replaceable(spark: SparkSession, path: str, own: str = "part-*") -> None:
    """Raise if ``path`` holds data other than previous output matching the ``own`` glob, in case it was mistyped."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    n_visible, n_output = (
        count_matches(spark, path, pattern) for pattern in ("[^._]*", own)
    )
    if not file_system.getFileStatus(hadoop_path).isDirectory() or n_visible > n_output:
        raise FileExistsError(
            f"{path} holds something other than earlier output, so it is not replaced"
        )


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_metadata(spark: SparkSession, path: str) -> str | None:
    """Read a metadata file written by ``write_note``, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_version(spark: SparkSession, path: str, before: dict, **changes) -> dict:
    """Write and return the version after ``before``. Two files alternate, so a crash cannot corrupt the latest one."""
    version = before | changes | {"number": before["number"] + 1}
    write_note(spark, f"{path}-{version['number'] % 2}", json.dumps(version))
    return version


def read_version(spark: SparkSession, path: str, **initial) -> dict:
    """Return the latest fully written version, or version 0 with the ``initial`` values if there is none."""
    versions = [initial | {"number": 0}]
    for file_index in (0, 1):
        with suppress(json.JSONDecodeError):
            versions.append(
                json.loads(read_metadata(spark, f"{path}-{file_index}") or "")
            )
    return max(versions, key=lambda version: version["number"])
