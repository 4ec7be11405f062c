"""Session helpers: a local session for scripts and the shared work folder.

Jobs that must cut lineage, keep a stage between runs, save a model or keep a stream's
checkpoint write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors, so work written there survives a lost executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lumen") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it gets a fresh
    folder of its own; on a cluster a missing setting is an error, because a folder on
    one machine is not visible to the others.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lumen-work-")
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for the given stage parts."""
    return "/".join([shared_root(spark), "lumen", *parts])


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """A short digest of input files (path, size, modification time) and parameters.

    Stages keyed by it are reused only while their inputs are unchanged.
    """
    parts: list[str] = []
    jvm = spark.sparkContext._jvm
    hconf = spark._jsparkSession.sessionState().newHadoopConf()
    for p in paths:
        try:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            files = hp.getFileSystem(hconf).listFiles(hp, True)  # a folder's own time doesn't change with its subfolders
            found = []
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
            parts.extend(sorted(found))
        except Exception:
            parts.append(p)
    parts.extend(repr(x) for x in params)
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers (pandas UDFs refer to it by name).

    The package is zipped once into the shared folder and added with ``addPyFile``, as
    ``--py-files`` would; executors that already have it installed are unaffected.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    files = []
    for dirpath, _, names in os.walk(pkg):
        files.extend(os.path.join(dirpath, n) for n in names if n.endswith(".py") or n.endswith(".sql"))
    files.sort()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for f in files:
            info = zipfile.ZipInfo(os.path.join("lumen", os.path.relpath(f, pkg)), date_time=(2020, 1, 1, 0, 0, 0))
            with open(f, "rb") as fh:
                z.writestr(info, fh.read())
    data = buf.getvalue()
    target = f"{shared_root(spark)}/lumen-py/lumen-{hashlib.sha1(data).hexdigest()[:12]}.zip"
    jvm = sc._jvm
    hconf = spark._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(hconf)
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
