"""Path and small-file utilities for any file system Spark is configured to use. None of them delete data."""

import re
import tempfile
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that outlives executors, named by ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="clipgauge-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme and authority Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, "_SUCCESS"))


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` if any path or glob has no matches."""
    for path in paths:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if not file_system.globStatus(hadoop_path):
            raise FileNotFoundError(f"Input path does not exist: {path}")


def _load_binary_files(spark: SparkSession, path: str) -> DataFrame:
    require_inputs(spark, path)
    return spark.read.format("binaryFile").load(str(path))


def _select_file_paths(files_df: DataFrame) -> DataFrame:
    return files_df.select(col("_metadata.file_path").alias("file"))


def list_non_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` URIs of non-empty files in a folder or glob, partitioned by size, without opening them."""
    return _select_file_paths(_load_binary_files(spark, path))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` URIs of zero-byte files. Scans skip them, so this uses Spark's file index in the JVM."""
    files_df = _load_binary_files(spark, path)
    jvm = spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    all_paths_df = DataFrame(jdf, spark).select(
        regexp_replace("value", "^([^:]+):///", "$1:/").alias("file")
    )
    return all_paths_df.join(_select_file_paths(files_df), "file", "left_anti")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically write a small metadata file to a folder."""
    file_system, target_path = _resolve_hadoop_path(spark, join_path(folder, name))
    _, temp_path = _resolve_hadoop_path(
        spark, join_path(folder, f"_{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"Another writer has published {join_path(folder, name)}")
