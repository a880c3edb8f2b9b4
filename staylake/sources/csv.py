"""Headered CSV landing files that read back to the values written.

Spark's CSV defaults lose information: padding is trimmed, empty text and NULL
both come back NULL, and an embedded line break splits a row.  These options
keep all three apart:

* leading/trailing white space is neither trimmed on write nor on read;
* quotes are escaped by doubling (RFC 4180), so any text survives;
* NULL is written as an empty unquoted field, empty text as ``""``; on read the
  quoted empty field is mapped to a marker and then back to ``''``;
* text that starts with that marker gets another one in front, and loses it on read;
* rows are read with ``multiLine`` so quoted line breaks stay inside a value
  (each file is then read by one task, so landing copies are written as many
  part files to keep reads parallel).
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from py4j.java_gateway import JavaObject
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker standing for a quoted empty field while parsing; mapped back to ''.
_EMPTY_MARKER = "\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}

# A file is read by one task, so a large part of a table becomes several files.
FILE_ROWS = 250_000

READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": _EMPTY_MARKER,
}


def landing_text(df: DataFrame) -> DataFrame:
    """Prepare columns for CSV so that no value changes on its way.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` with a fraction only where there is
    one, independent of the session's time zone; text like the marker is escaped.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = c.cast("string")
        elif f.dataType.typeName() == "string":
            c = F.when(c.startswith(_EMPTY_MARKER), F.concat(F.lit(_EMPTY_MARKER), c)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(out)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headered CSV part files of at most ``FILE_ROWS`` rows to ``path``."""
    landing_text(df).write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write one headered CSV file to ``path``, which must not exist yet.

    Rows are formatted by many tasks into parts without a header.  The parts are then
    joined behind a header line, byte by byte: the file system links their blocks where
    it can (HDFS), else they are copied one after another in a stream.  The file appears
    under its name when it is complete, and the parts are removed.
    """
    spark = df.sparkSession
    work = f"{path}.{uuid.uuid4().hex[:12]}"
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path
    files = place(path).getFileSystem(conf)
    if files.exists(place(path)):
        raise FileExistsError(path)
    try:
        landing_text(df).write.options(**WRITE_OPTIONS | {"header": "false"}).csv(f"{work}/parts")
        names = F.to_csv(F.struct(*(F.lit(c).alias(f"c{i}") for i, c in enumerate(df.columns))), {"quote": '"', "escape": '"'})
        out = files.create(place(f"{work}/joined"), False)
        try:
            out.write(bytearray((spark.range(1).select(names).first()[0] + "\n").encode()))
        finally:
            out.close()
        parts = sorted((s.getPath() for s in files.listStatus(place(f"{work}/parts"))
                        if s.getPath().getName().startswith("part-") and s.getLen() > 0), key=lambda p: p.getName())
        _join(spark, files, place(f"{work}/joined"), place(f"{work}/copied"), parts)
        joined = place(f"{work}/copied") if files.exists(place(f"{work}/copied")) else place(f"{work}/joined")
        if not files.rename(joined, place(path)):
            raise OSError(f"cannot name the exported file {path}")
    finally:
        files.delete(place(work), True)


def _join(spark: SparkSession, files: JavaObject, first: JavaObject, copied: JavaObject, parts: list[JavaObject]) -> None:
    """Append ``parts`` to ``first`` in place, or write all of them to ``copied`` where that is not supported."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    if not parts:
        return
    sources = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        sources[i] = part
    try:
        files.concat(first, sources)
    except UnsupportedOperationException:
        out = files.create(copied, False)
        try:
            for part in (first, *parts):
                source = files.open(part)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
                finally:
                    source.close()
        finally:
            out.close()


def _restored(name: str) -> Column:
    """A text column with the marker undone: alone it stands for empty text, in front it is an escape."""
    c = F.col(f"`{name}`")
    return F.when(c.startswith(_EMPTY_MARKER), F.substring(c, 2, 2**31 - 1)).otherwise(c).alias(name)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text of ``df`` has a line break."""
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if f.dataType.typeName() == "string"]
    return bool(texts) and not df.where(reduce(or_, (c.rlike("[\r\n]") for c in texts))).isEmpty()


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV with every column as text, empty text kept apart from NULL.

    Without ``line_breaks`` inside values, many tasks share the reading of a large file.
    """
    df = spark.read.options(**READ_OPTIONS | {"multiLine": str(line_breaks).lower()}).csv(path)
    return df.select([_restored(c) for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV guessing each column's type from its values.

    Type inference scans the data once more before the read; use it for
    exploration, not in scheduled jobs.
    """
    opts = {**READ_OPTIONS, "inferSchema": "true",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            "preferDate": "true", "dateFormat": "yyyy-MM-dd"}
    df = spark.read.options(**opts).csv(path)
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select([_restored(c) if c in text_cols else F.col(f"`{c}`") for c in df.columns])
