"""Directory listing and small metadata file I/O on any file system available to the session."""

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so it works on both HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self.hadoop_path = self._hadoop.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        # Concatenate in the JVM so thousands of paths take one Py4J call instead of several per path.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def data_names(self) -> list[str]:
        """Return the child names, excluding hidden entries that Spark readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def version(self) -> tuple[int, int]:
        """Return the size and modification time of the file at this path."""
        status = self.file_system.getFileStatus(self.hadoop_path)
        return status.getLen(), status.getModificationTime()

    def move_into(self, parent: "Folder", name: str) -> None:
        """Move this directory and its contents to `name` under `parent`."""
        self.file_system.mkdirs(parent.hadoop_path)
        if not self.file_system.rename(
            self.hadoop_path, self._hadoop.Path(parent.hadoop_path, name)
        ):
            raise OSError(f"Could not move {self.path} into {parent.path}")

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        path = self._hadoop.Path(self.hadoop_path, name)
        if not self.file_system.exists(path):
            return ""
        stream = self.file_system.open(path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        stream = self.file_system.create(
            self._hadoop.Path(self.hadoop_path, name), True
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
