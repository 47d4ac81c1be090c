"""Directory listing and marker file helpers, built on the same Hadoop FileSystem API that Spark uses."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the scheme."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.getFileStatus(fs_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``, or 0 if it does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength() if fs.exists(fs_path) else 0


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List a directory's entry names, skipping hidden ones that Spark ignores. A missing directory yields nothing."""
    fs, fs_path = hadoop_path(spark, folder)
    statuses = fs.listStatus(fs_path) if fs.exists(fs_path) else []
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a small text file atomically. Never overwrites an existing file."""
    temp_path = join_path(folder, f".{name}.draft")
    fs, fs_path = hadoop_path(spark, temp_path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, join_path(folder, name))


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or directory to its final path, which must not already exist."""
    fs, target = hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(hadoop_path(spark, temp_path)[1], target):
        raise OSError(f"could not publish {path}")
