"""File-system operations Spark's DataFrame API does not offer: rename,
existence checks and removal of folders this library created.

They go through the Hadoop FileSystem of the session, so the same calls work
on local folders, HDFS and object stores.
"""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def arrow_uri(uri: str) -> str:
    """A Hadoop address as Arrow writes it; both name the same file."""
    scheme, _, rest = uri.partition(":")
    return "s3:" + rest if scheme in ("s3a", "s3n") else uri


def arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path of a Hadoop address, for reading and writing inside tasks."""
    return FileSystem.from_uri(arrow_uri(uri))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (``file:/...`` for local folders)."""
    fs, hpath = _path(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``; the parent of ``target`` is created."""
    fs, src = _path(spark, source)
    _, dst = _path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def files_under(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in a folder."""
    fs, hpath = _path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isFile())


def folders_under(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in a folder."""
    fs, hpath = _path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


_made: set[str] = set()


def note_made(path: str) -> str:
    """Remember a new folder as this application's own, which lets it remove the folder again."""
    _made.add(path)
    return path


def made_here(path: str) -> bool:
    return path in _made


def remove_created(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run; any other is refused."""
    if not made_here(path):
        raise ValueError(f"{path} was not made by this application")
    fs, hpath = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, hpath = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they do not exist yet."""
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)
