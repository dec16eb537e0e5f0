"""Words, row keys, and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartflow.session import run_folder

# A word is a maximal run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, kind: str) -> DataFrame:
    """The frame written once as Parquet under the shared checkpoint folder
    and read back: later steps restart from these files, not from its plan."""
    spark = df.sparkSession
    path = run_folder(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of ``key``.  A threshold on the
    hash keeps tasks from each sending ``size`` candidates to Spark's driver."""
    share = min(1.0, 2 * size / max(1, rows.count()))
    draw = F.xxhash64(*key)
    highest = min(2**63 - 1, int(share * 2**64) - 2**63)
    return rows.filter(draw <= highest).orderBy(draw).limit(size)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Two hashes that name a row by id and text together.  Rows equal in both
    share them, which is harmless: equal rows get equal results."""
    key, text = F.col(id_col), F.col(text_col)
    return F.xxhash64(key, text).alias("row_a"), F.hash(text, key).alias("row_b")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by ``key`` (64-bit numbers), in frames that
    hold every row of each of their keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        if held and held[0][key].iat[0] == keys[-1]:
            held.append(batch)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if held or last:
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
        held = [batch.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def group_edges(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal keys starts, and the end of the last."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
