"""Session-level settings the jobs read: where shared output and checkpoints live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "driftwatch.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_CONF}) to a location every executor can reach."
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable, pointing it at the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that writes files.

    Each call gets its own folder, so a rerun never overwrites or mixes with an
    earlier run's files.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/driftwatch-output"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that `path` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` names a folder rather than a single file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def inputs_state(spark: SparkSession, folder: str) -> tuple:
    """Changes whenever a file under `folder` is added, removed or rewritten; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return tuple(files.agg(F.count("path"), F.sum(file)).first())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make `driftwatch` importable on executors for jobs that run Python there.

    Clusters that install the package on every node need nothing; otherwise the
    package is zipped once per application and added with `addPyFile`, which is
    what `--py-files` does at submit time.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_dir(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local or not os.path.isdir(os.path.dirname(local) or "/"):
        local = tempfile.gettempdir()
    target_dir = os.path.join(local, "driftwatch-pyfiles", uuid.uuid4().hex)
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "driftwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Reliably checkpoint a (small, per-step) table and return it.

    Jobs compose many per-step operators, each of which reads its input more
    than once; cutting lineage at these tables keeps plans small, and a lost
    executor never forces a recomputation back to the raw records.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHARED: dict = {}


def shared_per_session(fn):
    """Compute a job's (small, per-step) result once per session and state of the tables folder.

    Several jobs build on the same intermediate tables (step scores, flags,
    monitor logs); the first call materialises the table with a reliable
    checkpoint and later calls in the same application reuse it until the folder's
    files change.
    """
    import functools

    @functools.wraps(fn)
    def wrapper(spark: SparkSession, tables_dir: str):
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), fn.__module__, fn.__qualname__)
        state = inputs_state(spark, tables_dir)
        if key not in _SHARED or _SHARED[key][0] != state:
            _SHARED[key] = state, materialize(fn(spark, tables_dir))
        return _SHARED[key][1]

    return wrapper
