"""Comparing rows that share a bucket, with no bucket too large for a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def in_blocks(rows: DataFrame, spread_by: str, most: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows of equal ``bucket`` (a long) to blocks so that any two of them meet in exactly one.

    A bucket of up to ``most`` rows is one block. A larger one is cut into
    slices by a hash of ``spread_by``, and each pair of slices is a block of
    its own, so that no task holds the bucket. Rows alone in a bucket are left
    out. Adds the columns ``slice`` (the row's), ``pair`` (the block's slices)
    and ``block`` (a number for bucket and pair), and sorts every partition by
    the latter.
    """
    sizes = rows.groupBy("bucket").count().where("count > 1")
    slices = F.ceil(F.col("count") / (most / 2)).cast("int")
    slices = F.when(F.col("count") <= most, 1).otherwise(slices)
    own = F.pmod(F.xxhash64(F.lit("slice"), F.col(spread_by)), F.col("slices")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda j: F.array(F.least("slice", j), F.greatest("slice", j)))
    return (
        rows.join(sizes.select("bucket", slices.alias("slices")), "bucket")
        .withColumn("slice", own)
        .withColumn("pair", F.explode(pairs))
        .drop("slices")
        .withColumn("block", F.xxhash64("bucket", "pair"))
        .repartition("block")
        .sortWithinPartitions("block")
    )


def whole_blocks(batches: Iterator[pa.RecordBatch], least: int = 50_000) -> Iterator[pa.Table]:
    """Batches sorted by ``block``, joined and cut so that no block is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < least:
            continue
        table = pa.Table.from_batches(held)
        blocks = table["block"].to_numpy()
        cut = int(np.flatnonzero(blocks != blocks[-1])[-1]) + 1 if blocks[0] != blocks[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)
