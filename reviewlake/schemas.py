"""Canonical schemas of the review layers, defined once.

Parsers, DDL and stream sources derive from these definitions, so the field order of a broker
message, the columns of a layer and the catalog definition of its table cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 15 fields of one review, in wire order: a message value and an export line list them so.
REVIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("marketplace", T.StringType()),
    ("customer_id", T.StringType()),
    ("review_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_parent", T.StringType()),
    ("product_title", T.StringType()),
    ("product_category", T.StringType()),
    ("star_rating", T.IntegerType()),
    ("helpful_votes", T.IntegerType()),
    ("total_votes", T.IntegerType()),
    ("vine", T.StringType()),
    ("verified_purchase", T.StringType()),
    ("review_headline", T.StringType()),
    ("review_body", T.StringType()),
    ("purchase_date", T.DateType()),
]

REVIEW_COLUMNS: list[str] = [name for name, _ in REVIEW_FIELDS]
NUMERIC_REVIEW_COLUMNS: list[str] = ["star_rating", "helpful_votes", "total_votes"]

CUSTOMER_COLUMNS: list[str] = [
    "customer_id", "customer_name", "gender", "date_of_birth", "city", "state",
]
CUSTOMER_ATTRIBUTES: list[str] = CUSTOMER_COLUMNS[1:]

GOLD_KEYS: list[str] = [
    "city", "state", "review_timestamp", "date_of_birth", "gender", "helpful_votes", "purchase_date",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Wire review: the 15 typed fields.
WIRE_REVIEW = _struct(REVIEW_FIELDS)
# Export review: the same 15 fields, every one a string, as the file carries them.
EXPORT_REVIEW = _struct([(n, T.StringType()) for n in REVIEW_COLUMNS])
# Bronze reviews: the wire review plus the ingest time.
BRONZE_REVIEW = _struct(REVIEW_FIELDS + [("review_timestamp", T.TimestampType())])
BRONZE_COLUMNS: list[str] = BRONZE_REVIEW.fieldNames()
# Customers: all strings.
CUSTOMER = _struct([(n, T.StringType()) for n in CUSTOMER_COLUMNS])
# Silver reviews: bronze, then the five customer attributes.
SILVER_REVIEW = _struct(
    REVIEW_FIELDS
    + [("review_timestamp", T.TimestampType())]
    + [(n, T.StringType()) for n in CUSTOMER_ATTRIBUTES]
)
SILVER_COLUMNS: list[str] = SILVER_REVIEW.fieldNames()
# The envelope a broker source delivers for each message.
TOPIC_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
# Gold fact: seven grouping attributes, the average rating, and additive measures.
GOLD_FACT = T.StructType([
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("review_timestamp", T.TimestampType(), True),
    T.StructField("date_of_birth", T.StringType(), True),
    T.StructField("gender", T.StringType(), True),
    T.StructField("helpful_votes", T.IntegerType(), True),
    T.StructField("purchase_date", T.DateType(), True),
    T.StructField("average_star_rating", T.DoubleType(), True),
    T.StructField("review_count", T.LongType(), True),
    T.StructField("rating_sum", T.LongType(), True),
    T.StructField("rating_count", T.LongType(), True),
])


def ddl(schema: T.StructType) -> str:
    """Column list of a ``CREATE TABLE`` statement, in Spark SQL type names."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def describe(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A table's schema as rows: position from 1, column name, Spark type name, nullability.

    Only the schema travels through the driver, never data.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def apply_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select a table's columns by name in the order of ``schema``, converting each to its type.

    Text converts through the strict parsers (whole numbers, year-month-day dates), so malformed
    values become NULL instead of failing the job or being truncated. Missing columns become
    typed NULLs.
    """
    from reviewlake.functions.parsing import to_type

    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(to_type(F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
