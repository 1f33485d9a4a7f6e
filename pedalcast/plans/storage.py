"""Where intermediate results are materialized to cut lineage.

Results reused by several downstream steps are written once to the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir`` (a reliable checkpoint survives lost
executors, unlike a local one).  Without that setting they go to the warehouse, which all
machines of a cluster share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate results: ``spark.checkpoint.dir``, else the warehouse."""
    sc = spark.sparkContext
    return sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint folder for one materialized result."""
    return f"{checkpoint_dir(spark).rstrip('/')}/pedalcast/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage", **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it.

    One job computes and writes the result (a plain ``checkpoint()`` would compute it
    twice unless cached); readers then start from the files, so the lineage is cut and
    a lost executor never forces the upstream scan to run again.  ``options`` are those of the
    Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
