"""Scans of the landed raw tables and publication of derived relations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.schemas import RAW_SCHEMAS


def table_location(source_dir: str, name: str) -> str:
    """Path of a landed table: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, location: str, schema: T.StructType | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read one table from a file location or, without a path separator, the catalog.

    With a schema the files are read with it (no inference); catalog tables are
    projected onto it so their columns come out in the documented order.
    """
    if "/" not in location and not location.endswith(f".{fmt}"):
        df = spark.table(location)
        return df.select(*schema.fieldNames()) if schema is not None else df
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table by name from a folder of landed parquet tables."""
    return scan_source(spark, table_location(source_dir, name), RAW_SCHEMAS[name])


def publish_views(relations: Mapping[str, DataFrame]) -> None:
    """Expose relations under names that SQL can query in this session."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def scan_excluding(spark: SparkSession, name: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Read a named table whole, or without some columns (``SELECT * EXCEPT``)."""
    return spark.table(name).drop(*exclude)
