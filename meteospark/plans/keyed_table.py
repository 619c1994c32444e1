"""Tables kept by key, of which a merge rewrites only the parts that change.

Rows lie in hash buckets of their key. A manifest names the folder that holds each bucket::

    parts/merge=.../_bucket=.../    Parquet files
    manifests/version=.../          one line of JSON each

A merge reads the buckets its updates fall into, writes them anew beside the old ones and then
publishes a manifest. Buckets that come out as they were keep their old files, so merging the same
updates again publishes nothing. A merge that stops leaves the last manifest, and with it the
last complete state. One merge runs on a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meteospark.session import cut_lineage, delete_folder, release

_BUCKET = "_bucket"
_VERSION = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, folder: str, complete: bool = True) -> list[int]:
    """Numbers of the manifests in a folder, ascending; those of stopped merges only if asked for."""
    root, fs = _fs(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete or fs.exists(success):
                found.append(int(name[len(_VERSION):]))
    return sorted(found)


def manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest complete manifest: number of ``buckets``, ``schema``, and per bucket in use its
    ``merge``, ``rows`` and ``digest``."""
    found = versions(spark, f"{root}/manifests")
    return json.loads(spark.read.text(f"{root}/manifests/{_VERSION}{found[-1]:08d}").first()[0]) if found else None


def _read(spark: SparkSession, root: str, held: dict, wanted: list[str]) -> DataFrame:
    schema = StructType.fromJson(held["schema"])
    paths = [f"{root}/parts/merge={held['parts'][b]['merge']}/{_BUCKET}={b}" for b in wanted if b in held["parts"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, root: str) -> DataFrame | None:
    """The last complete state, or None for a table never written."""
    held = manifest(spark, root)
    return None if held is None else _read(spark, root, held, list(held["parts"]))


def _digests(written: DataFrame) -> dict[str, dict]:
    """Rows and a hash of the content per bucket; null markers keep (1, null) and (null, 1) apart."""
    columns = [F.col(f"`{c}`") for c in written.columns if c != _BUCKET]
    content = F.xxhash64(*columns, *[c.isNull() for c in columns])
    found = written.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(content).alias("digest"))
    return {str(r[_BUCKET]): {"rows": r["rows"], "digest": r["digest"]} for r in found.collect()}


def merge(root: str, updates: DataFrame, key: list[str], reduce: Callable[[DataFrame], DataFrame], buckets: int = 32) -> DataFrame:
    """Merges ``updates`` into the table and returns its new state.

    ``reduce`` gets the stored and the new rows of some keys, all rows of a key together, and returns the
    rows to keep, in the same columns and without repeats. Reducing its own result with the same updates
    again must change nothing. ``buckets`` counts when the table is first written: choose it so
    that a bucket is a few files. The driver holds one manifest entry per bucket."""
    spark = updates.sparkSession
    held = manifest(spark, root) or {"buckets": buckets, "schema": updates.schema.jsonValue(), "parts": {}}
    fields = StructType.fromJson(held["schema"]).fields
    bucket = F.pmod(F.xxhash64(*key), F.lit(held["buckets"])).cast("int")
    new = cut_lineage(updates.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields]), "updates")
    touched = [str(r[0]) for r in new.select(bucket).distinct().collect()]

    name = uuid.uuid4().hex
    folder = f"{root}/parts/merge={name}"
    merged = reduce(_read(spark, root, held, touched).unionByName(new)).select(*[f"`{f.name}`" for f in fields])
    merged.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(folder)
    release(new)

    schema = StructType([*fields, StructField(_BUCKET, IntegerType())])
    written = _digests(spark.read.schema(schema).parquet(folder))
    old = held["parts"]
    same = [b for b in written if b in old and {**written[b], "merge": old[b]["merge"]} == old[b]]
    for b in same:
        delete_folder(spark, f"{folder}/{_BUCKET}={b}")
    parts = {b: p for b, p in old.items() if b not in touched or b in same}
    parts |= {b: {**p, "merge": name} for b, p in written.items() if b not in same}
    numbers = versions(spark, f"{root}/manifests", complete=False)  # a stopped merge keeps its number
    if parts != old or not numbers:
        line = json.dumps({**held, "parts": parts})
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(
            f"{root}/manifests/{_VERSION}{numbers[-1] + 1 if numbers else 1:08d}")
    return _read(spark, root, {**held, "parts": parts}, list(parts))
