"""The review topic: broker options, stream and batch readers, publishing.

The broker connector is Spark's ``kafka`` source and sink. Credentials are always the caller's;
nothing here holds an address or a login. Without a broker, a folder of Parquet files with the
same envelope schema stands in for the topic, so every job downstream of the envelope runs
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas

# Spark's SCRAM login module, used for SASL/SCRAM authentication against the brokers.
SCRAM_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"


def broker_options(
    bootstrap_servers: str,
    username: str | None = None,
    password: str | None = None,
    mechanism: str = "SCRAM-SHA-512",
    protocol: str = "SASL_SSL",
) -> dict[str, str]:
    """Connection options for the broker, with SASL login when a user is given."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        opts["kafka.security.protocol"] = protocol
        opts["kafka.sasl.mechanism"] = mechanism
        opts["kafka.sasl.jaas.config"] = (
            f'{SCRAM_LOGIN_MODULE} required username="{username}" password="{password}";'
        )
    return opts


def subscribe_options(
    connection: dict[str, str],
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = 1000,
) -> dict[str, str]:
    """Read options: subscribe, start at the earliest offset, bound each micro-batch."""
    opts = dict(connection)
    opts["subscribe"] = topic
    opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts["failOnDataLoss"] = "true"
    return opts


def read_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a topic as a stream of envelopes (key, value, topic, partition, offset, ...)."""
    return spark.readStream.format("kafka").options(**options).load()


def read_topic_batch(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a topic's retained messages, from the earliest offset, as a batch table."""
    opts = {k: v for k, v in options.items() if k != "maxOffsetsPerTrigger"}
    opts.setdefault("startingOffsets", "earliest")
    opts.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**opts).load()


def read_topic_folder_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of envelope Parquet files read as a topic stream (the broker stand-in)."""
    reader = spark.readStream.schema(schemas.TOPIC_ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def inspect(envelopes: DataFrame) -> DataFrame:
    """Topic, partition, offset, and key and value decoded as UTF-8 text (NULL stays NULL)."""
    return envelopes.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def encode_messages(
    rows: DataFrame, key: Column | None = None, fields: list[str] | None = None, sep: str = "\t",
) -> DataFrame:
    """Encode rows as messages: the fields joined by ``sep`` as the UTF-8 value, and a key.

    A NULL field is written as ``''`` so positions never shift (``concat_ws`` alone would skip
    it). The key is NULL unless an expression is given.
    """
    fields = fields or schemas.REVIEW_COLUMNS
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]
    value = F.concat_ws(sep, *parts).cast("binary")
    key_col = (key.cast("string").cast("binary") if key is not None
               else F.lit(None).cast("binary"))
    return rows.select(key_col.alias("key"), value.alias("value"))


def parity_key(index: Column) -> Column:
    """A message key from a row number's parity, for spreading messages over two keys."""
    return F.when(index % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def publish(messages: DataFrame, connection: dict[str, str], topic: str) -> None:
    """Publish (key, value) rows to the topic, with producer idempotence off."""
    (messages.select("key", "value").write.format("kafka")
     .options(**connection)
     .option("topic", topic)
     .option("kafka.enable.idempotence", "false")
     .save())


def publish_to_folder(messages: DataFrame, folder: str, topic: str) -> None:
    """Append (key, value) rows to a topic stand-in folder, stamped with the topic name."""
    (messages.select("key", "value", F.lit(topic).alias("topic"))
     .write.mode("append").parquet(folder))
