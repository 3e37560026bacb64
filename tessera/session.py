"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import partial

from pyspark.sql import SparkSession

# Settings every job assumes: UTC rendering of timestamps, adaptive execution
# (runtime broadcast choice, partition coalescing, skew-join splitting) and
# Arrow for the pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged rows and state snapshots.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own,
    so a cluster job never falls back to a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the checkpoint root that no earlier call returned."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_code_of(spark: SparkSession, obj) -> None:
    """Make the top-level package that defines ``obj`` importable in Python workers.

    Operators that run Python on the executors (fetching, embedding) call
    this for their own functions and for the fetcher or model factory they
    are given, the same as passing the package with ``--py-files``.  The zip
    is built once per session on the driver and Spark copies it to every
    executor.  Installed packages are left to the workers' own copies, and
    objects from ``__main__``, built-in modules or single-file
    modules are left to cloudpickle.
    """
    import os
    import sys
    import sysconfig
    import zipfile

    obj = obj.func if isinstance(obj, partial) else obj
    module = getattr(obj, "__module__", None) or type(obj).__module__
    name = module.split(".")[0]
    key = (id(spark.sparkContext), name)
    top = sys.modules.get(name)
    if key in _SHIPPED or name == "__main__" or top is None \
            or not getattr(top, "__path__", None):
        return
    source = os.path.dirname(top.__file__)
    if source.startswith(tuple(sysconfig.get_paths()[x] for x in ("purelib", "platlib", "stdlib"))):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-py-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(source):
            for file in files:
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    zf.write(full, os.path.relpath(full, os.path.dirname(source)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
