"""Opening from Python tasks the same files that Spark means by a path."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"([a-z][a-z0-9+.-]*):")
#: Names that Hadoop's connectors give to stores which PyArrow knows under another name.
_PYARROW_NAMES = {"s3a": "s3", "s3n": "s3"}


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path. One without a scheme lies in the cluster's default file system, as
    everywhere in Spark, and not on the disk of the machine that opens it."""
    if _SCHEME.match(path):
        return path.rstrip("/")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getUri().toString().rstrip("/") + system.makeQualified(target).toUri().getPath().rstrip("/")


def pyarrow_address(address: str) -> str:
    """A full address as PyArrow writes it."""
    scheme = _SCHEME.match(address)[1]
    return _PYARROW_NAMES.get(scheme, scheme) + address[len(scheme):]


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full address and the path in it, for use in tasks. Stores that need
    credentials take them from the executor's environment."""
    local = re.match(r"file:(?://)?(/.*)", address, re.DOTALL)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(pyarrow_address(address))
