"""Small file-system steps through the Hadoop API, so any Hadoop URI works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(hadoop_path(spark, path)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly in folder; empty when it does not exist."""
    fs = filesystem(spark, folder)
    p = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, found with one call."""
    return [s.getPath().toString() for s in filesystem(spark, pattern).globStatus(hadoop_path(spark, pattern)) or []]


def move_new_files(spark: SparkSession, moves: list[tuple[str, str, int]]) -> None:
    """Move files, given as (from, to, modification time in ms), to paths of one file system where nothing is yet."""
    if not moves:
        return
    store, path = filesystem(spark, moves[0][1]), _jvm(spark).org.apache.hadoop.fs.Path
    for src, dst, millis in moves:
        target = path(dst)
        if not store.rename(path(src), target):
            raise OSError(f"rename to {dst} failed")
        store.setTimes(target, int(millis), -1)


def mkdirs(spark: SparkSession, folder: str) -> None:
    filesystem(spark, folder).mkdirs(hadoop_path(spark, folder))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move src to dst, replacing an existing dst in one rename.

    The old file stays in place until the new one is complete, and the
    rename's outcome is checked.
    """
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = hadoop_path(spark, src), hadoop_path(spark, dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    fc.mkdir(d.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    fc.rename(s, d, opts)
    if not fc.util().exists(d):
        raise OSError(f"rename to {dst} failed")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file; a reader finds the old text or the new one, never a part."""
    aside = f"{path}.new"
    out = filesystem(spark, aside).create(hadoop_path(spark, aside), True)
    try:
        out.write(text.encode())
    finally:
        out.close()
    replace_file(spark, aside, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a short file; None when it does not exist."""
    if not exists(spark, path):
        return None
    file = filesystem(spark, path).open(hadoop_path(spark, path))
    try:
        return bytes(file.readAllBytes()).decode()
    finally:
        file.close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a temporary folder that the caller created in this run."""
    fs = filesystem(spark, folder)
    fs.delete(hadoop_path(spark, folder), True)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    filesystem(spark, path).setTimes(hadoop_path(spark, path), int(millis), -1)


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as the fully qualified URI that Spark reports in file paths, with a trailing '/'."""
    p = hadoop_path(spark, folder)
    q = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return q if q.endswith("/") else q + "/"
