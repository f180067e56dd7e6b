"""Exact distinct counts of integers, using bitmaps of 64-bit words.

Grouping by :func:`bitmap_word_index` and aggregating with :func:`bitmap_word_agg` combines up to 64
consecutive integers, and all their duplicates, into one row before the shuffle. The number of set
bits is the distinct count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(col_name: str) -> Column:
    """Return the index of the bitmap word that holds each value's bit, aliased as ``word``."""
    return F.shiftright(col_name, 6).alias("word")


def bitmap_word_agg(col_name: str) -> Column:
    """Aggregate a column's values into a 64-bit word with one bit set per distinct value."""
    return F.expr(f"bit_or(shiftleft(1L, int({col_name} & 63)))")
