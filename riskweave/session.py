"""Spark session settings and the shared work folder.

Jobs that write artifacts (score files, weight snapshots, streaming
checkpoints, lineage cuts) put them under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage, so
it is read from the session and never invented there; only a local session
without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

#: Settings that matter for every job in this package, at any scale.
#: AQE re-plans joins and partition counts at run time and splits skewed
#: join partitions; the broadcast threshold is the size check that decides
#: when a dimension table is shipped to every task instead of shuffled.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskweave",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Work folders of local sessions that named none, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for artifacts: the session's ``spark.checkpoint.dir``.

    A session without that setting falls back to the folder given to
    ``SparkContext.setCheckpointDir``; a local session without either gets a
    new temporary folder.  A cluster session without either is an error,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
            or sc.getCheckpointDir())
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="riskweave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's artifacts under :func:`work_root`; Spark creates it.

    With ``fresh`` a new, unique subfolder is returned, for runs whose output
    must not meet an earlier run's files.
    """
    path = f"{work_root(spark)}/riskweave/{job}"
    return f"{path}/{uuid.uuid4().hex}" if fresh else path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getName() for found in files.listStatus(place))


#: Part of every state folder's name; raised when what jobs keep there changes.
STATE_VERSION = 2


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where a job over ``data_dir`` keeps its progress from run to run."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{job_dir(spark, job)}/v{STATE_VERSION}-{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    work_root(spark)


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder, computing it once.

    The data is cached while the checkpoint is written so the plan runs a
    single time; the returned DataFrame reads the checkpoint files and so
    survives the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder among the session's shared work files, and read it back.

    Later steps then read only the columns they need, and a lost executor
    costs no recomputation.
    """
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    The package is zipped once per application in a temporary folder on the
    driver; ``SparkContext.addPyFile`` copies it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="riskweave-py-")) / f"{pkg.name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for p in sorted(pkg.rglob("*")):
            if p.is_file() and "__pycache__" not in p.parts:
                zf.write(p, f"{pkg.name}/{p.relative_to(pkg)}")
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
