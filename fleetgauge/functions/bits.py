"""Integer bitsets stored as 64-bit words, which can be partially aggregated with ``bit_or`` before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(col_name: str) -> Column:
    """Return the index of the word that contains the integer's bit."""
    return F.shiftright(col_name, 6)


def bit_mask(col_name: str) -> Column:
    """Return a mask with only the integer's bit set."""
    return _shift_left(1, col_name)


def mask_from(col_name: str) -> Column:
    """Return a mask with the integer's bit and all higher bits set."""
    return _shift_left(-1, col_name)


def mask_below(col_name: str) -> Column:
    """Return a mask with all bits below the integer's bit set."""
    return F.bitwise_not(mask_from(col_name))


def _shift_left(pattern: int, col_name: str) -> Column:
    bit_offset = F.col(col_name).bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(pattern).cast("bigint"), bit_offset)
