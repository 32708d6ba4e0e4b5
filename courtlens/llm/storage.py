"""Reading, writing and dealing out tables for the text operators."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.session import run_dir
from courtlens.sources.tables import materialize, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps don't make it again, and a lost
    executor takes nothing with it."""
    return materialize(df, run_dir(df.sparkSession, job))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's vocabulary file; ``TOKENIZER_DIR`` names the folder by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_shared(uri: str, write: bool = False):
    """A file of the shared folder, by path or URI, in whatever store that folder is."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    if not write:
        return store.open_input_file(path)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def range_starts(df: DataFrame, key: str, parts: int) -> list[int]:
    """Up to ``parts`` values of ``key`` that cut its rows into even ranges; the first is the smallest."""
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(parts)], 20 * parts), F.min(key)).first()
    return sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])})


def range_of(key: Column, starts: list[int]) -> Column:
    """The number of the range that ``key`` falls into."""
    cuts = np.array(starts[1:], np.int64)

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(np.int64), side="right").astype(np.int32))

    return number(key)
