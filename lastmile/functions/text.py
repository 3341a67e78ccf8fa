"""Text helpers: pseudonyms and rounding for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(order_id: Column, salt: str, digits: int = 16) -> Column:
    """First ``digits`` lower-case hex digits of SHA-256 over 'salt:order_id'.

    Stable across dates and runs for the same salt; a null id stays null.
    """
    return F.substring(F.sha2(F.concat(F.lit(salt), F.lit(":"), order_id), 256), 1, digits)


def round_half_up(value: Column, places: int) -> Column:
    """Round half up in decimal, returned as a double.

    Integers and decimals are rounded exactly; doubles are rounded on their
    shortest decimal text, which is what a reader of the number sees.
    """
    return F.round(value, places).cast("double")


def metres_to_km(metres: Column, places: int = 2) -> Column:
    """Whole metres to km rounded half up, using exact integer arithmetic."""
    step = 10 ** (3 - places)
    return F.floor((metres + step // 2) / F.lit(step)) / F.lit(10 ** places)


def decimal_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half up in exact decimal arithmetic."""
    num = numerator.cast("decimal(38,18)")
    return F.round(F.try_divide(num, denominator.cast("decimal(20,0)")), places).cast("double")
