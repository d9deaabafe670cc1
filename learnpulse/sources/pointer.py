"""A small file that names the current folders of a table and is replaced in one step.

Data is always written to new folders first.  Readers ask the pointer where to
look, so they see all of a change or nothing of it, and a job that fails half way
leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _file(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, found, found.getFileSystem(conf)


def read_pointer(spark: SparkSession, path: str) -> Any | None:
    """What the pointer says, or None before it was first written."""
    jvm, _, found, files = _file(spark, path)
    if not files.exists(found):
        return None
    stream = files.open(found)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def swap_pointer(spark: SparkSession, path: str, value: Any) -> None:
    """Replace what the pointer says; a reader finds either the old or the new text."""
    jvm, conf, found, files = _file(spark, path)
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = files.create(fresh, False)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    context.rename(files.makeQualified(fresh), files.makeQualified(found), how)
