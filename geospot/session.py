"""Where jobs keep their own files.

Jobs that must write (typed tables, quarantines, stream checkpoints, merge targets)
default to a folder under the shared directory named by ``spark.checkpoint.dir``, so
every executor of a cluster can reach it.  Callers may pass explicit paths instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs always maps to the same folder, so a restarted
    stream or merge finds its own checkpoint; different inputs never share one.
    """
    tag = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{shared_dir(spark)}/geospot/{job}/{tag}"
