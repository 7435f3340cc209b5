"""Path utilities for scratch data and versioned output tables.

An output table is a folder of numbered versions, such as ``feature_table/write=000002``. A version
is committed only once Spark has written its ``_SUCCESS`` marker, and nothing is ever overwritten or
deleted. An interrupted job therefore leaves the previous version intact, and a job can read the
table it is about to replace. Concurrent writers to the same table are not supported.
"""

import tempfile
import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` use the shared folder named in ``spark.checkpoint.dir``; return it.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scarpline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str = "results") -> str:
    """Return a unique path in this application's subfolder of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{ensure_checkpoint_dir(spark)}/scarpline-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths of the files and folders matching a glob pattern."""
    # PySpark has no file system API, so use Hadoop's.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    matches = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        hadoop_path
    )
    return sorted(match.getPath().toString() for match in matches or [])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme. The path does not need to exist."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(
        hadoop_path
    )


def next_version_folder(spark: SparkSession, table: str) -> str:
    """Return the next version's folder, numbered after all existing versions, committed or not."""
    versions = [
        int(path.rpartition("=")[2]) for path in glob_paths(spark, f"{table}/write=*")
    ]
    return f"{table}/write={max(versions, default=-1) + 1:06d}"


def list_committed_folders(spark: SparkSession, table: str) -> list[str]:
    """List a table's committed version folders, oldest first. ``table`` may be a glob pattern."""
    markers = glob_paths(spark, f"{table}/write=*/_SUCCESS")
    folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
    return sorted(folders, key=lambda folder: int(folder.rpartition("=")[2]))


def get_latest_folder(spark: SparkSession, table: str) -> str:
    """Return the folder of a table's latest committed version."""
    folders = list_committed_folders(spark, table)
    if not folders:
        raise FileNotFoundError(
            f"No table is stored at {table}; run the job that writes it."
        )
    return folders[-1]


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash that changes when any file under ``paths`` is added, moved or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.hex(metadata_hash))).first()[0]


def resolve_task_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, as Python tasks cannot use Hadoop's API."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )
