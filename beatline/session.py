"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or models put them below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; only a local session without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "beatline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` defaults to 8 in local mode; on a cluster the
    cluster's own setting stays, and adaptive execution coalesces partitions
    towards the advisory size.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and models.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is created and
    registered; a cluster session without the setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_dir = tempfile.mkdtemp(prefix="beatline-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(os.path.join(local_dir, "rdd"))
    return local_dir


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df, name: str = "lineage"):
    """Materialise ``df`` as a table in the shared work folder and cut its lineage.

    A written Parquet table computes ``df`` once (a reliable checkpoint runs
    it a second time to write its files), stays columnar and compressed, and
    survives the loss of any executor.
    """
    return stage(df, name)


def stage(df, name: str):
    """Write ``df`` once as Parquet below the work folder and return it read back.

    Used where a derived table is read more than once (for example a series
    that is both measured and transformed), so the work behind it runs once
    and later stages start from a compact columnar copy.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system that Spark reads it with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
