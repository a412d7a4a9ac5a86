"""Log lines written by the counting agent and the recommender."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import text_or_none


def user_count_message(user: Column, count: Column) -> Column:
    """``User <id> has listened to <n> songs.``"""
    return F.concat(F.lit("User "), text_or_none(user), F.lit(" has listened to "),
                    count.cast("string"), F.lit(" songs."))


def artist_count_message(artist: Column, count: Column) -> Column:
    """``Artist <name> has been played <n> times.``"""
    return F.concat(F.lit("Artist "), text_or_none(artist), F.lit(" has been played "),
                    count.cast("string"), F.lit(" times."))


def price_text(price: Column) -> Column:
    """``$0.00`` style price, ``N/A`` when unknown."""
    return F.when(price.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.lit("$"), F.format_string("%.2f", price.cast("double"))))


def recommendation_message(user: Column, track_name: Column, artist_name: Column,
                           price: Column) -> Column:
    """``Recommendation for <user>: <track> by <artist> ($<price>)``."""
    return F.concat(F.lit("Recommendation for "), text_or_none(user), F.lit(": "),
                    text_or_none(track_name), F.lit(" by "), text_or_none(artist_name),
                    F.lit(" ("), price_text(price), F.lit(")"))
