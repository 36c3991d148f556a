"""Catalog: views, layer namespaces and external tables over existing layer folders.

Table definitions derive from the schemas in ``reviewlake.schemas``, so the declared types are
the types the layers hold. Tables are external (``LOCATION``): dropping a definition keeps the
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlake import schemas


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a batch or streaming frame for SQL; SQL over a streaming view is again a stream."""
    df.createOrReplaceTempView(name)
    return df


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if absent. Its folder defaults to one under the shared checkpoint
    root, never the session's working directory."""
    if location is None:
        from reviewlake.workspace import checkpoint_root

        location = f"{checkpoint_root(spark)}/reviewlake/_catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def drop_table(spark: SparkSession, qualified_name: str) -> None:
    """Drop a definition; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")


def declare_external_table(
    spark: SparkSession, qualified_name: str, schema: T.StructType, location: str,
    fmt: str = "parquet",
) -> None:
    """Replace the definition of an external table over an existing folder."""
    drop_table(spark, qualified_name)
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schemas.ddl(schema)}) USING {fmt} LOCATION '{location}'"
    )


def show_ddl(spark: SparkSession, qualified_name: str) -> str:
    """The table's definition text."""
    return spark.sql(f"SHOW CREATE TABLE {qualified_name}").first()[0]


def table_columns(spark: SparkSession, qualified_names: list[str]) -> DataFrame:
    """One row per (table_name, position): column_name and its Spark type name.

    Only catalog metadata passes through the driver.
    """
    rows = []
    for name in qualified_names:
        for i, f in enumerate(spark.table(name).schema.fields):
            rows.append((name, i + 1, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


# The layer tables: name, schema, and the folder under a layer root that holds its files.
LAYER_TABLES: list[tuple[str, T.StructType, str]] = [
    ("bronze.reviews", schemas.BRONZE_REVIEW, "bronze/reviews"),
    ("bronze.customers", schemas.CUSTOMER, "bronze/customers"),
    ("silver.reviews", schemas.SILVER_REVIEW, "silver/reviews"),
]


def register_layers(
    spark: SparkSession, layer_root: str, locations: dict[str, str] | None = None,
    catalog_root: str | None = None,
) -> list[str]:
    """Create the ``bronze`` and ``silver`` namespaces if absent and declare the layer tables
    over their existing files: ``layer_root/<folder>`` unless ``locations`` names another path.

    Idempotent: a second run replaces the same definitions with equal ones. Nothing is copied.
    """
    locations = locations or {}
    catalog_root = catalog_root or f"{layer_root}/_catalog"
    for ns in ("bronze", "silver"):
        create_namespace(spark, ns, f"{catalog_root}/{ns}.db")
    names = []
    for name, schema, folder in LAYER_TABLES:
        declare_external_table(spark, name, schema, locations.get(name, f"{layer_root}/{folder}"))
        names.append(name)
    return names


def register_gold(spark: SparkSession, gold_path: str, fmt: str = "parquet",
                  name: str = "gold.fact_review") -> str:
    """Declare the gold fact as an external table in the ``gold`` namespace."""
    namespace = name.split(".")[0]
    create_namespace(spark, namespace)
    declare_external_table(spark, name, schemas.GOLD_FACT, gold_path, fmt)
    return name


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Replace ``path`` with ``df`` hash-bucketed and sorted by ``key``, declared as ``name``.

    A join on ``key`` against a bucketed table shuffles only the other side; a stream joined
    with it each micro-batch moves only the batch, never the whole table.
    """
    namespace = name.split(".")[0] if "." in name else None
    if namespace:
        create_namespace(df.sparkSession, namespace)
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return df.sparkSession.table(name)
