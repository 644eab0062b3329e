"""SimHash fingerprints of documents, and the search for near ones, in column expressions.

Each word of a text votes on all 64 bits with its hash: for a 1 where the hash
has the bit, against it elsewhere, with a weight that grows with the word's
length, as long words say more about a text than short ones. The fingerprint
has the bits that won.

Near fingerprints are found in permuted tables: the bits are cut into blocks,
and each table puts some blocks in front, which near fingerprints must share in
at least one table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import WORD_BREAK

BITS = 64
#: Two sums lie in one long, for bits 32 apart.
_LANES = (1 << 32) + 1


def word_weight(word: Column) -> Column:
    """1 to 15, by the word's length; 0 for an empty one."""
    return F.when(F.length(word) > 0, F.least(F.greatest(F.length(word) - 2, F.lit(1)), F.lit(15))).otherwise(0).cast("long")


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """keys and fingerprint (a long) of each text. A text without votes, null ones too, has fingerprint 0.

    keys: columns that tell rows apart; rows equal in them count as one text.
    """
    words = texts.select(*keys, F.explode_outer(F.split("text", WORD_BREAK)).alias("word"))
    votes = words.select(*keys, F.coalesce(F.xxhash64("word"), F.lit(0)).alias("hash"), F.coalesce(word_weight(F.col("word")), F.lit(0)).alias("weight"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"votes{i}") for i in range(BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *sums)

    def bit(won: Column, place: int) -> Column:
        value = 1 << place
        return F.when(won, F.lit(value - (1 << 64) if place == 63 else value)).otherwise(F.lit(0))

    bits = F.lit(0)
    for i in range(BITS // 2):
        low, high = F.col(f"votes{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"votes{i}", 32)
        bits = bits.bitwiseOR(bit(2 * low > F.col("weight"), i)).bitwiseOR(bit(2 * high > F.col("weight"), i + 32))
    return counted.select(*keys, bits.cast("long").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(wanted: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a fingerprint in ``wanted`` and one in ``prints`` that differ in at most ``radius`` bits.

    Both have a column fingerprint (a long), without repeats. Returns wanted, found and distance.
    """
    bounds = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << to) - (1 << at) for at, to in zip(bounds, bounds[1:])]
    masks = [x - (1 << 64) if x >> 63 else x for x in (p | q for p, q in combinations(blocks, 2))]

    def tables(df: DataFrame, name: str) -> DataFrame:
        fronts = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(x)) for x in masks))
        return df.select(F.col("fingerprint").alias(name), F.posexplode(fronts).alias("table", "front"))

    differ = F.col("wanted").bitwiseXOR(F.col("found"))
    # A pair that shares the front of several tables is taken from the first of them.
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(x)) == 0, F.lit(i)) for i, x in enumerate(masks)))
    pairs = tables(wanted, "wanted").join(tables(prints, "found"), ["table", "front"])
    return pairs.where((F.bit_count(differ) <= radius) & (first == F.col("table"))).select("wanted", "found", F.bit_count(differ).alias("distance"))
