"""Small file-system helpers over Hadoop's FileSystem API.

Used for durable stage markers and atomic pointer files; they work on any
storage Spark can write to (local, HDFS, object stores with atomic rename).
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def snapshot(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """(file count, total bytes, latest modification time) of a file or folder.

    Times are those of the entries directly in ``path``; a partition folder's
    time changes with the files in it. The listing crosses to Python as one
    text, however many entries there are.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return (0, 0, 0)
    total = fs.getContentSummary(p)
    describe = spark.sparkContext._jvm.org.apache.commons.lang3.builder.ToStringBuilder
    listing = describe.reflectionToString(fs.listStatus(p))
    times = [int(t) for t in re.findall(r"; modification_time=(\d+);", listing)]
    return (total.getFileCount(), total.getLength(), max(times, default=0))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move ``src`` to ``dst`` (a folder rename on the same file system)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a sibling file and put that in place of ``path`` in one step.

    A reader finds the old text or the new one at any time, never none.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    whole = fs.makeQualified(p)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(whole.toUri(), conf).rename(fs.makeQualified(tmp), whole, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def write_json_atomic(spark: SparkSession, path: str, obj) -> None:
    write_text_atomic(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    t = read_text(spark, path)
    return None if t is None else json.loads(t)
