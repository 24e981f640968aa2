"""Exports: Parquet with column names, JSON documents one per line (gzip or plain),
CSV, and routing envelopes.

Every export is a distributed write with one file per task; no export funnels rows
through one task. An export replaces earlier output at its path.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamp formats that keep microseconds in text exports.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Text keeps white space at its ends, and empty text is told from NULL, which is not quoted.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}

# File extensions Spark's text writer gives, and those of JSON exports.
_TEXT_EXTENSIONS = {None: ".txt", "gzip": ".txt.gz"}
_JSON_EXTENSIONS = {None: ".json", "gzip": ".json.gz"}


def unload_parquet(df: DataFrame, path: str, max_records_per_file: Optional[int] = None) -> None:
    """Export ``df`` to Parquet under ``path`` with its column names."""
    w = df.write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def _codec(compression: Optional[str]) -> Optional[str]:
    if compression in (None, "none", "NONE", "uncompressed"):
        return None
    if compression.lower() in ("gzip", "gz"):
        return "gzip"
    raise ValueError(f"unsupported compression: {compression}")


def _rename_written(spark: SparkSession, path: str, old_ext: str, new_ext: str) -> None:
    """Give the part files this export just wrote under ``path`` their JSON extension."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    names = [status.getPath().getName() for status in fs.listStatus(root)]

    def rename(name: str) -> None:
        target = name[: -len(old_ext)] + new_ext
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(root, name), jvm.org.apache.hadoop.fs.Path(root, target)):
            raise OSError(f"could not rename {name} to {target} in {path}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, [n for n in names if n.startswith("part-") and n.endswith(old_ext)]))


def unload_json(
    df: DataFrame,
    document: Column,
    path: str,
    compression: Optional[str] = "gzip",
    max_records_per_file: Optional[int] = None,
) -> None:
    """Export documents as compact JSON, one per line, not wrapped in a column name.

    ``document`` is a variant (or any value ``to_json`` accepts). Every row gives a line; a
    missing document is written as ``null``. Files end in ``.json`` or ``.json.gz``.
    """
    codec = _codec(compression)
    lines = df.select(F.coalesce(F.to_json(document), F.lit("null")).alias("value"))
    w = lines.write.mode("overwrite")
    if codec:
        w = w.option("compression", codec)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.text(path)
    _rename_written(df.sparkSession, path, _TEXT_EXTENSIONS[codec], _JSON_EXTENSIONS[codec])


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of exported JSON files (gzip or plain) as text, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "doc")


def unload_csv(df: DataFrame, path: str, compression: Optional[str] = None) -> None:
    """Export ``df`` as CSV under ``path``, replacing earlier output.

    Fields with quotes, separators or line breaks are quoted, so text survives a
    round trip byte for byte; timestamps keep microseconds.
    """
    w = (
        df.write.mode("overwrite")
        .option("header", "true")
        .options(**_EXACT_TEXT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
    )
    codec = _codec(compression)
    if codec:
        w = w.option("compression", codec)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``unload_csv`` with the given schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .options(**_EXACT_TEXT, nullValue="\u0001")
        .option("multiLine", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(path)
    )


def envelopes(
    source: DataFrame,
    key: Column,
    data: Column,
    sitemap_name: str,
    destination_path: str,
    structure_path_length: float,
    storage_type: int,
    file_extension: str = "json.gz",
) -> DataFrame:
    """Wrap each source row in a routing envelope with five routing fields."""
    return source.select(
        key.alias("Key"),
        data.alias("Data"),
        F.lit(sitemap_name).alias("SitemapName"),
        F.lit(destination_path).alias("DestinationPath"),
        F.lit(file_extension).alias("FileExtension"),
        F.lit(float(structure_path_length)).cast("double").alias("StructurePathLength"),
        F.lit(int(storage_type)).cast("bigint").alias("StorageType"),
    )


def unload_envelopes(df: DataFrame, path: str, max_records_per_file: Optional[int] = None) -> None:
    """Write envelopes as gzip JSON objects, one per line, replacing earlier output."""
    w = df.write.mode("overwrite").option("compression", "gzip").option("ignoreNullFields", "false")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.json(path)
