"""Session helpers shared by the jobs.

The jobs never create or configure a SparkSession themselves: the caller owns
it. The only thing they need from it is a reliable folder for checkpoints and
job output, which on a cluster must be shared storage (HDFS, S3, ...).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.dumpworks.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the
    SparkContext when it is only present as ``spark.checkpoint.dir``.

    When neither is set, a local-mode session (one machine, so local disk is
    all the storage there is) gets a fresh temporary folder; any other session
    raises, because lineage cuts must go to storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} (a shared folder) before running jobs that checkpoint"
            )
        conf = tempfile.mkdtemp(prefix="dumpworks-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, conf)
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs called without an explicit target write.

    ``spark.dumpworks.output.dir`` wins; otherwise a folder next to the checkpoints.
    """
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/dumpworks-output"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`output_root` for one run of a job."""
    return f"{output_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
