"""Synthetic person records for testing jobs without real personal data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fragments used to generate person and place names.
_FIRST_SYLLABLES = "Al Ber Cor Dal El Fen Gar Hal Is Jor Kel Lin Mar Nor Os Pel Ros Sel Tam Val".split()
_MIDDLE_SYLLABLES = "a e i o u an el in or us".split()
_GIVEN_NAME_SUFFIXES = "da lia mir na ra ric sa ton va wen".split()
_FAMILY_NAME_SUFFIXES = "berg by dale ley man more sen ski ward wick".split()
_TOWN_SUFFIXES = "bridge bury field ford haven mouth stead ville".split()
_TOWN_PREFIXES = ("", "", "", "", "North ", "South ", "Port ", "Lake ")
_STREET_TYPES = "Avenue Drive Lane Road Street Way".split()

EARLIEST_BIRTH = date(1910, 1, 1)
LATEST_BIRTH = date(2024, 12, 31)


def generate_people(spark: SparkSession, num_rows: int, seed: int) -> DataFrame:
    """Generate ``num_rows`` records with the people table's columns and ``person_id`` from 0.

    Every value is derived from a hash of ``seed`` and ``person_id``, so rows are deterministic
    across clusters and retries, and increasing ``num_rows`` only adds rows.
    """
    if num_rows < 0:
        raise ValueError("the number of people cannot be negative")
    row_seed = F.xxhash64(F.lit(seed).cast("long"), "id")

    def random_int(salt: str, low: int, high: int) -> Column:
        return (
            F.pmod(F.xxhash64(row_seed, F.lit(salt)), F.lit(high - low + 1)) + low
        ).cast("int")

    def random_string(salt: str, *fragment_pools: Sequence[str]) -> Column:
        parts = (
            F.split(F.lit("|".join(choices)), r"\|")[
                random_int(f"{salt} {i}", 0, len(choices) - 1)
            ]
            for i, choices in enumerate(fragment_pools)
        )
        return F.concat(*parts)

    given_name = random_string(
        "given name", _FIRST_SYLLABLES, _MIDDLE_SYLLABLES, _GIVEN_NAME_SUFFIXES
    )
    family_name = random_string(
        "family name", _FIRST_SYLLABLES, _MIDDLE_SYLLABLES, _FAMILY_NAME_SUFFIXES
    )
    city = random_string("city", _TOWN_PREFIXES, _FIRST_SYLLABLES, _TOWN_SUFFIXES)
    street_line = F.concat_ws(
        " ",
        random_int("house", 1, 999),
        random_string("street", _FIRST_SYLLABLES, _FAMILY_NAME_SUFFIXES),
        random_string("kind", _STREET_TYPES),
    )
    city_line = F.concat_ws(" ", city, random_int("postcode", 10_000, 99_999))
    birth_date = F.date_add(
        F.lit(EARLIEST_BIRTH),
        random_int("born", 0, (LATEST_BIRTH - EARLIEST_BIRTH).days),
    )
    # Phone numbers 555-0100 to 555-0199 are reserved for fictional use.
    phone = F.concat(
        random_int("area", 200, 999), F.lit("-555-0"), random_int("line", 100, 199)
    )
    return spark.range(num_rows).select(
        F.col("id").alias("person_id"),
        F.concat_ws(" ", given_name, family_name).alias("name"),
        F.concat_ws("\n", street_line, city_line).alias("address"),
        birth_date.cast("string").alias("birth_date"),
        phone.alias("phone"),
        city.alias("city"),
    )
