"""Flattening of staff records with a delimited team column and a map of personal details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import coalesce_false
from waybill.functions.text import is_full_match, trim_to_null

HIGH_AGE_THRESHOLD = 30


def flatten(staff: DataFrame) -> DataFrame:
    """Split ``team`` into club and country, and extract gender and age from their map column.

    These four columns and ``first_name`` are trimmed, and are null if empty or missing.
    """
    team = F.col("team")
    details = F.col("gender_and_age")
    return staff.select(
        "id",
        trim_to_null(F.col("first_name")).alias("first_name"),
        trim_to_null(F.substring_index(team, ",", 1)).alias("club"),
        trim_to_null(F.split_part(team, F.lit(","), F.lit(2))).alias("country"),
        "salary",
        trim_to_null(details["gender"]).alias("gender"),
        trim_to_null(details["age"]).alias("age"),
        "dep_id",
    )


def get_full_names(staff: DataFrame) -> DataFrame:
    """Return ``id`` and full ``name`` for rows with an id. The name is null if either part is."""
    full_name = F.concat("first_name", F.lit(" "), "second_name")
    return staff.filter(F.col("id").isNotNull()).select("id", full_name.alias("name"))


def parse_age() -> Column:
    """Parse the flattened ``age`` column as an integer; null for invalid values such as ``n/a``."""
    age = F.col("age")
    return F.when(is_full_match(age, "[0-9]{1,9}"), age.try_cast("int"))


def is_high_age() -> Column:
    """Return whether the age exceeds ``HIGH_AGE_THRESHOLD``; false rather than null if unknown."""
    return coalesce_false(parse_age() > HIGH_AGE_THRESHOLD)
