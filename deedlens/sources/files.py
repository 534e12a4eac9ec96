"""File operations that Spark doesn't expose, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(root: str, *segments: str) -> str:
    """Append path segments to a local path or a storage URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a URI."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def make_temporary_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory that is deleted when the application exits. Fails if it exists."""
    fs, path = resolve_hadoop_path(spark, uri)
    if fs.exists(path):
        raise FileExistsError(uri)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty file. Fails if the file exists."""
    fs, path = resolve_hadoop_path(spark, uri)
    fs.create(path, False).close()


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, path = resolve_hadoop_path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_text(spark: SparkSession, uri: str, content: str) -> None:
    """Create a text file. Fails if the file exists."""
    fs, path = resolve_hadoop_path(spark, uri)
    with closing(fs.create(path, False)) as stream:
        stream.write(content.encode())


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file into a string."""
    fs, path = resolve_hadoop_path(spark, uri)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()
