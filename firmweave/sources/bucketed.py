"""Read and write tables bucketed and sorted by a key, so joins on that key avoid shuffling the table.

Spark stores the bucket spec in its catalog, which may not outlive the session. The spec is therefore also saved as
metadata in the table directory and used to register the table on read. Other readers see plain Parquet.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from firmweave.sources.folders import qualify_path, read_metadata, write_metadata


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a new bucketed table. Each task writes one file per bucket it has rows for, so partition by bucket first.

    Either ``repartition(buckets, key)`` or a join with a table that has the same bucket count gives that partitioning.
    """
    spark = rows.sparkSession
    table = f"firmweave_{uuid4().hex}"
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(
        table, path=qualify_path(spark, path)
    )
    schema_ddl = spark.table(table).schema.toDDL()
    write_metadata(
        spark,
        path,
        {"table": table, "key": key, "buckets": buckets, "columns": schema_ddl},
    )


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the table's bucket count, or None if it is not bucketed."""
    return (read_metadata(spark, path) or {}).get("buckets")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table, registering it in the session catalog if needed."""
    metadata = read_metadata(spark, path)
    if metadata is None:
        raise ValueError(f"{path} is no bucketed table")
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {metadata["table"]} ({metadata["columns"]}) USING parquet
        CLUSTERED BY (`{metadata["key"]}`) SORTED BY (`{metadata["key"]}`) INTO {metadata["buckets"]} BUCKETS
        LOCATION '{location}'"""
    )
    return spark.table(metadata["table"])
