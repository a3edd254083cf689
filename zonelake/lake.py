"""Where zone tables live, and where a job may keep durable intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ZONES = ("landing", "formatted", "trusted", "exploitation")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut and intermediate tables are written there, because it is
    visible to every executor.  A local-mode session without the setting (a
    single machine, as in tests) gets a fresh private folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonelake-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


@dataclass(frozen=True)
class Lake:
    """A lake root with one folder per zone and one sub-folder per table."""

    root: str

    def table(self, zone: str, name: str) -> str:
        if zone not in ZONES and zone not in ("quarantine", "history", "state"):
            raise ValueError(f"unknown zone {zone!r}")
        return f"{self.root.rstrip('/')}/{zone}/{name}"

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Lake":
        """A new, empty lake below the checkpoint folder, for one self-contained run."""
        return cls(f"{checkpoint_root(spark)}/zonelake/{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back, cutting its lineage.

    Used where an iterative plan would otherwise repeat its inputs at every
    step.  This runs a Spark job now, not when the result is used.  The files
    go when the Spark driver ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/zonelake/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
