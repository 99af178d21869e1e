"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.session import fresh_output_dir

BLOCK_BYTES = 2 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of earlier
    steps, and gives the planner the true size of what follows.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as set it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        taken.add(name)
        free.append(name)
    return free


def text_key(text: str = "text"):
    """Fingerprint that tells apart rows which share an id or have none."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text.

    A text is never cut: one longer than the limit is a block of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def raw_texts(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(batch.column(text).cast(pa.binary()), b"").to_pylist()
