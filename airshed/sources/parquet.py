"""Parquet readers that enforce an explicit schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from airshed.schemas import require_columns
from airshed.sources.files import Location

# Directory where a streaming file sink logs its committed files.
STREAM_METADATA_DIR = "_spark_metadata"


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*[name.lower() for name in df.columns])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(lit(False))


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    partition_paths: Sequence[str] = (),
) -> DataFrame:
    """Read the columns in ``schema``, matching stored column names case-insensitively.

    Where Spark would fill a missing column with nulls, this raises, or omits the column if it is
    ``optional``. A directory without data files is read as an empty table.
    ``partition_paths`` restricts the read to the given partition directories.
    """
    read_schema, options = _resolve_schema_and_options(
        Location(spark, path), schema, optional
    )
    df = (
        spark.read.schema(read_schema)
        .options(**options)
        .parquet(*partition_paths or [path])
    )
    return lowercase_columns(df.select(read_schema.names))


def stream_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_with_schema`, but stream files as they arrive in a directory."""
    read_schema, options = _resolve_schema_and_options(
        Location(spark, path), schema, optional=()
    )
    reader = spark.readStream.schema(read_schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return lowercase_columns(reader.parquet(path).select(read_schema.names))


def _resolve_schema_and_options(
    table: Location, schema: StructType, optional: Collection[str]
) -> tuple[StructType, dict[str, str]]:
    """Return the read schema (declared types with stored column names) and the reader options."""
    # Spark skips non-partition subdirectories unless recursive file lookup is enabled.
    is_partitioned = table.has_partitions()
    options = (
        {"basePath": table.path} if is_partitioned else {"recursiveFileLookup": "true"}
    )
    # If the path does not exist, let Spark expand it as a glob or raise an error.
    sample_path = table.first_data_file() if table.exists() else table.path
    if sample_path is None:
        return schema, options
    if (table / STREAM_METADATA_DIR).exists():
        # Only the streaming sink's metadata log identifies which files are committed.
        sample_path = table.path
    file_columns = table.spark.read.options(**options).parquet(sample_path).columns
    require_columns(
        file_columns,
        [name for name in schema.names if name not in optional],
        table.path,
    )
    column_map = {name.lower(): name for name in file_columns}
    fields = [
        StructField(column_map[f.name], f.dataType)
        for f in schema
        if f.name in column_map
    ]
    return StructType(fields), options
