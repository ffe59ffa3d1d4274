"""Reading the raw marketplace tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlake.sources.storage import path_exists


def conform(df: DataFrame, schema: T.StructType, keep_others: bool = False) -> DataFrame:
    """Select the schema's columns by name, cast to its types.

    With ``keep_others``, columns outside the schema follow as they are.

    Casts that already hold are removed by the optimizer, so for well-typed
    Parquet this is free; text input (CSV) is typed here, with unreadable
    values becoming NULL instead of failing the job.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source = df[field.name]
            if df.schema[field.name].dataType == field.dataType:
                cols.append(source.alias(field.name))
            else:
                cols.append(source.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_others:
        known = set(schema.fieldNames())
        cols += [df[f"`{name}`"] for name in df.columns if name not in known]
    return df.select(*cols)


def read_raw(spark: SparkSession, folder: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """One raw table, ``{folder}/{name}{suffix}``, typed to its known schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}{suffix}")
    schema = RAW_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_raw_tables(
    spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """The named raw tables of a folder, as lazy DataFrames keyed by name."""
    return {name: read_raw(spark, folder, name) for name in names}


def raw_state(spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES) -> str:
    """A short text that changes whenever a file of the named tables does.

    Spark lists the files with their sizes and times; none is opened. Tables
    that the folder does not hold are left out.
    """
    paths = [path for name in names if path_exists(spark, path := f"{folder.rstrip('/')}/{name}.parquet")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{state[0]:x}x{state[1] & (1 << 64) - 1:016x}"
