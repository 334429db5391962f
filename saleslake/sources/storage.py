"""Small files and folders in the store that holds the lake, through Spark's own file-system access."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system of a path and the path as it knows it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder."""
    fs, jpath = _at(spark, path)
    return bool(fs.exists(jpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder in ascending order; none if there is no such folder."""
    fs, jpath = _at(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jpath)) if fs.exists(jpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _at(spark, path)
    fs.mkdirs(jpath)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    fs, jpath = _at(spark, path)
    _, unfinished = _at(spark, f"{path}.unfinished")
    stream = fs.create(unfinished)
    stream.write(bytearray(text.encode()))
    stream.close()
    fs.rename(unfinished, jpath)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _at(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made in the same run."""
    fs, jpath = _at(spark, path)
    fs.delete(jpath, True)
