"""Distinct raters in a form that adds up over loads: one bit for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.activity import rating_month


def monthly_rater_bits(ratings: DataFrame) -> DataFrame:
    """The users who rated in each UTC month, as bitmaps: month, part and bits.

    A part holds 32,768 consecutive user ids in 4 KB, so ids should be dense.
    Ratings without a time or a user are left out.
    """
    known = ratings.where("timestamp IS NOT NULL AND user_id IS NOT NULL")
    part, bit = F.bitmap_bucket_number("user_id"), F.bitmap_bit_position("user_id")
    return known.groupBy(rating_month().alias("month"), part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))


def monthly_rater_counts(bits: DataFrame) -> DataFrame:
    """Exact distinct users of each month, from bitmaps of any parts of the ratings."""
    merged = bits.groupBy("month", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy("month").agg(F.sum(F.bitmap_count("bits")).alias("raters"))
