"""Session settings and the shared work folder.

Jobs that must write intermediate tables (to cut lineage, to publish
atomically, or to round-trip a file format) write them below the folder named
by ``spark.checkpoint.dir``. On a cluster that folder is shared storage that
survives the loss of any executor. Only a session that runs on one machine may
leave it unset; it then gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC instants, adaptive execution with skew-join
# splitting, and ANSI SQL (the parsers rely on try_* functions, not on ANSI off).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # of a repeated key in a JSON object the last one counts
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "touchline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (error when unset on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="touchline-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs can "
            "write intermediate and published tables"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/touchline/{job}/{uuid.uuid4().hex}"
