"""Where jobs write: landing, stage, raw, analytics, snapshots and state.

Every job writes under one root folder that the cluster shares, taken from
the session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). The library never picks a machine-local
folder by itself.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return root.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment, keyed by the input it was built from."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def landing(self, table: str) -> str:
        return self.path("landing", table)

    def stage(self, table: str) -> str:
        return self.path("stage", table)

    def raw(self, table: str) -> str:
        return self.path("raw_data", table)

    def analytics(self, table: str) -> str:
        return self.path("analytics", table)

    def snapshots(self, table: str) -> str:
        return self.path("snapshots", table)

    def quarantine(self, table: str) -> str:
        return self.path("quarantine", table)

    def reports(self, table: str) -> str:
        return self.path("reports", table)

    def state(self, name: str) -> str:
        return self.path("state", name)


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of jobs reading ``data_dir``.

    Each input folder gets its own subfolder, so jobs over different inputs
    never merge into each other's tables.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Warehouse(f"{shared_root(spark)}/airlake-{key}")
