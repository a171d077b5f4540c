"""Table loading and the shared folder where jobs write their outputs.

Jobs write their results (scored tables, models, centres, stream sinks) below
the folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor can reach. The folder is read from the session; this
module never invents a machine-local one.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern for one Parquet table, be it a file or a folder of part files.

    File streams accept a single file only through a pattern.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises if it is unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so jobs can write their outputs and cut lineage"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh output folder for one run of ``job``.

    Below ``base`` when given, else below the shared folder. Jobs only ever
    create new folders, so no earlier output is replaced or removed.
    """
    root = base.rstrip("/") if base else f"{shared_dir(spark)}/blogsift/{job}"
    return f"{root}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later stages and
    retries after a lost executor start from durable files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``blogsift`` importable in Python workers (once per application).

    Jobs that run pandas code on executors pickle references to this
    package. A cluster deployment usually passes it with ``--py-files``;
    otherwise the package is zipped into the shared folder and added with
    ``addPyFile``. Non-local shared folders are left to the deployment.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(base, "blogsift", "_python", app)
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "blogsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)
