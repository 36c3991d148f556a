"""Invented, repeatable customer records, one per distinct reviewer.

Each attribute is picked by hashing (seed, customer id, attribute name) into a fixed list, so a
record depends only on the seed and the id: never on row order, partitioning or the run date.
The work is one distinct over reviewer ids and one projection of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.quality import US_STATES

# Invented given names, by gender.
GIVEN_NAMES_F = [
    "Alice", "Beatrice", "Clara", "Diana", "Elena", "Fiona", "Grace", "Helen", "Irene", "Julia",
    "Karen", "Laura", "Maria", "Nora", "Olivia", "Paula", "Rosa", "Sara", "Teresa", "Vera",
]
GIVEN_NAMES_M = [
    "Adam", "Bruno", "Carl", "David", "Edward", "Frank", "George", "Henry", "Isaac", "James",
    "Kevin", "Louis", "Martin", "Noah", "Oscar", "Peter", "Robert", "Simon", "Thomas", "Victor",
]
FAMILY_NAMES = [
    "Abbott", "Barker", "Carter", "Dalton", "Ellis", "Fisher", "Garner", "Hale", "Ingram", "Jensen",
    "Keller", "Lowell", "Mercer", "Nolan", "Owens", "Porter", "Quinn", "Reyes", "Sutton", "Turner",
    "Underwood", "Vaughn", "Walsh", "Yates", "Zimmer",
]
# Parts of invented city names: a stem and an ending, combined by hash.
CITY_STEMS = [
    "Ash", "Birch", "Cedar", "Elm", "Fair", "Glen", "Green", "Hazel", "Lake", "Maple",
    "Mill", "North", "Oak", "Pine", "River", "Rock", "Spring", "Stone", "West", "Willow",
]
CITY_ENDINGS = ["field", "ford", "haven", "ton", "ville", "wood", "brook", "dale", "port", "view"]

# Birth dates fall in [BIRTH_START, BIRTH_START + BIRTH_SPAN_DAYS).
BIRTH_START = "1925-01-01"
BIRTH_SPAN_DAYS = 29_200


def _pick(values: list[str], seed: int, field: str) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("customer_id"), F.lit(field))
    index = F.pmod(h, F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def synthesize_customers(reviews: DataFrame, seed: int = 42) -> DataFrame:
    """One invented record per distinct non-null customer id; no field is NULL."""
    ids = reviews.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    gender = F.when(
        F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id"), F.lit("gender")), F.lit(2)) == 0,
        F.lit("F"),
    ).otherwise(F.lit("M"))
    given = F.when(gender == "F", _pick(GIVEN_NAMES_F, seed, "given")).otherwise(
        _pick(GIVEN_NAMES_M, seed, "given")
    )
    name = F.concat_ws(" ", given, _pick(FAMILY_NAMES, seed, "family"))
    days = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id"), F.lit("birth")), F.lit(BIRTH_SPAN_DAYS))
    birth = F.date_add(F.lit(BIRTH_START).cast("date"), days.cast("int"))
    city = F.concat(_pick(CITY_STEMS, seed, "city_stem"), _pick(CITY_ENDINGS, seed, "city_end"))
    return ids.select(
        "customer_id", name.alias("customer_name"), gender.alias("gender"),
        F.date_format(birth, "yyyy-MM-dd").alias("date_of_birth"), city.alias("city"),
        _pick(US_STATES, seed, "state").alias("state"),
    )
