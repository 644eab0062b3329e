"""A training mix of several sources by Poisson replication.

Each source gets a share of the mix by its weight, and so a mean number of
times that its documents are repeated. A document's own number is drawn from
the Poisson distribution with that mean: a hash of the document is taken as a
uniform number and put through the inverse distribution function. So means
need not be whole, and the draw is the same whenever it is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import saved

#: Means above this are drawn as a sum of several smaller ones, as exp(-mean) becomes zero.
LARGEST_MEAN = 500


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """source and rate: how often each source's documents are repeated in the mean.

    The mix has ``epochs`` times the characters of these sources, dealt to them
    in proportion to ``weights`` (source, weight; once each). Without weights,
    a source's weight is its number of characters to the power ``exponent``:
    1 keeps the sources' shares, 0 makes them equal. Sources without a weight,
    or one that is not positive, get no row; nor do sources without text. A
    null source is a source like others.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size")).where("size > 0")
    sizes = saved(sizes, "source-sizes")
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        own = weights.select(F.col("source").alias("own_source"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(own, F.col("source").eqNullSafe(F.col("own_source"))).where("weight > 0")
    total = sizes.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    share = F.col("weight") / F.lit(total["weight"])
    return sizes.select("source", (share * F.lit(total["size"]) * epochs / F.col("size")).alias("rate"))


def _distribution(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... repetitions, until none is left that a double can tell from 1."""
    most = F.ceil(mean + 9 * F.sqrt(mean) + 25).cast("int")
    start = F.struct(F.exp(-mean).alias("one"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        one = state["one"] * mean / k
        return F.struct(one.alias("one"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + one)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["sums"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Documents of all sources, repeated towards the sources' weights and shuffled over the whole result.

    Returns all columns of ``docs`` and copy (1, 2, ...; a column of that name
    is replaced). See repetition_rates for the parameters. Rows equal in
    doc_id and text are repeated equally often; a null text may be drawn too.
    """
    rates = repetition_rates(docs, weights, exponent, epochs)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.withColumn("_parts", parts).select(
        F.col("source").alias("_source"), "_parts", _distribution(F.col("rate") / F.col("_parts")).alias("_chances")
    )
    rates = saved(rates, "repetition-rates")

    def draw(n: Column, part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("_own", part), 11) * F.lit(2.0**-53)
        return n + F.size(F.filter("_chances", lambda chance: chance <= uniform))

    # The input's columns travel in one struct, so that none can clash with the columns made here.
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    rows = docs.select(row, F.col("source").alias("_by"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_own"))
    rows = rows.join(rates, F.col("_by").eqNullSafe(F.col("_source")))
    times = F.aggregate(F.sequence(F.lit(0), F.col("_parts") - 1), F.lit(0), draw)
    rows = rows.select("_row", "_own", times.alias("_times")).where("_times > 0")
    rows = rows.select("_row", "_own", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
    rows = rows.select("_row", "_copy", F.xxhash64(F.lit(seed + 1), "_own", "_copy").alias("_place"))
    rows = rows.repartition("_place").sortWithinPartitions("_place")
    return rows.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c != "copy"), F.col("_copy").alias("copy"))
