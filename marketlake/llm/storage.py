"""Tables that an operator stores between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import checkpoint_root


def new_folder(spark: SparkSession) -> str:
    """A path of its own in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.

    Cuts the lineage: later steps, and retries after a lost executor, start
    from the files. They stay until the checkpoint folder is cleared, since
    results read from them.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
