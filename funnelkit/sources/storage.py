"""Where jobs keep their tables, stream checkpoints and lineage cuts.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`, never a machine-local temporary folder, so any executor
can be lost and the job still finds its data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

PACKAGE_DIR = "funnelkit"


def _layout() -> str:
    from funnelkit import __version__
    return f"{PACKAGE_DIR}-{__version__}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def source_key(root: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, root: str, *parts: str, spec: object = None) -> str:
    """Folder of one job's outputs for one input folder and report specification."""
    key = source_key(root) if spec is None else f"{source_key(root)}-{source_key(repr(spec))}"
    return "/".join([shared_dir(spark), _layout(), job, key, *parts])
