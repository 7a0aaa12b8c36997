"""Where jobs keep their intermediate and result tables.

All written tables and lineage checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job that writes tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/dqimpact/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used after iterative steps so that a lost executor recomputes from the checkpoint
    rather than from the start of a long lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value when Spark sends them to Python workers.

    Pandas UDFs defined in this package then run on executors where the package is not
    installed; a cluster deployment may still ship it with ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
