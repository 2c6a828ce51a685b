"""File utilities built on the Hadoop FileSystem API (HDFS, object stores, local disk)."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Empty marker file that identifies a directory as starcast output. Spark's readers ignore it.
_OUTPUT_MARKER = "_STARCAST"

_managed_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    matches = _matches(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, path: str, text: str, temp_path: str
) -> None:
    """Create a small file atomically by writing to ``temp_path`` and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_file = _resolve(spark, temp_path)
    stream = fs.create(temp_file, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_file, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``create_temporary_folder`` before exit. No-op for any other path."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_managed_folder(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> None:
    """Write Parquet to a directory that must not exist yet, so ``remove_managed_folder`` can safely delete it."""
    writer.mode("errorifexists").parquet(path)
    _managed_folders.add(path)


def remove_managed_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``write_managed_folder`` in this run. No-op for any other path."""
    if path in _managed_folders:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
        _managed_folders.remove(path)


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` if any path or glob pattern has no matches."""
    for path in paths:
        if not _matches(spark, path):
            raise FileNotFoundError(f"input {path} does not exist")


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *other_paths: str
) -> None:
    """Raise ``FileExistsError`` if ``output_path`` equals, contains or is nested under any of ``other_paths``."""
    output_prefix = qualify_path(spark, output_path).rstrip("/") + "/"
    for path in other_paths:
        other_prefix = qualify_path(spark, path).rstrip("/") + "/"
        if output_prefix.startswith(other_prefix) or other_prefix.startswith(
            output_prefix
        ):
            raise FileExistsError(f"output {output_path} overlaps {path}")


def require_replaceable(spark: SparkSession, output_path: str) -> None:
    """Raise ``FileExistsError`` unless ``output_path`` is new, empty or the output of a previous run.

    This prevents a mistyped path from overwriting unrelated data.
    """
    fs, hadoop_path = _resolve(spark, output_path)
    _, marker = _resolve(spark, f"{output_path}/{_OUTPUT_MARKER}")
    if not fs.exists(hadoop_path) or fs.exists(marker):
        return
    # An interrupted write leaves only Spark's _temporary directory behind.
    if any(
        status.getPath().getName() != "_temporary"
        for status in fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{output_path} exists and is not the output of an earlier run"
        )


def overwrite_output(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Save to ``path``, overwriting the output of a previous run if present."""
    require_replaceable(spark, path)
    writer.mode("overwrite").save(path)
    fs, marker = _resolve(spark, f"{path}/{_OUTPUT_MARKER}")
    fs.createNewFile(marker)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet using ``overwrite_output``."""
    overwrite_output(df.sparkSession, df.write.format("parquet"), path)
