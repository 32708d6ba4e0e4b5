"""Readers and writers.  Every raw table is read with its explicit schema; derived tables are
written as Parquet into folders the caller names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlens.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def arriving_files(data_dir: str, name: str) -> str:
    """Glob of the files of table ``name`` arriving in ``data_dir``: the table's own file or
    folder and any later ``<name>*.parquet`` beside it."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Read raw table ``name`` as a stream of Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def materialize(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the stored result of ``df`` at ``target`` and return a reader of it.

    The write replaces the previous version as a whole (a full refresh).  Reading the written
    files back cuts the lineage, so later jobs start from the stored table.
    """
    # A session may replace only the partitions that are written again; here the others go as well.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)
