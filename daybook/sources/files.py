"""File system operations that Spark's readers and writers do not provide."""

import uuid
from copy import copy

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self._is_local = self._path.toString().startswith("file:")

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other._path.toString()}/".startswith(
            self._path.toString().rstrip("/") + "/"
        )

    def names(self) -> list[str]:
        """List directory entry names. A file returns its own name, a missing path an empty list."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string: a Py4J call per entry would cost more than the listing.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\n") if path]

    def data_names(self) -> list[str]:
        """List entry names, excluding the marker, checksum and temporary files that Spark skips."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        """Read a small file, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._without_checksums().open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file via rename, so a crash cannot leave a partial write."""
        fs = self._without_checksums()
        fs_package = "org.apache.hadoop.fs"
        temp_path = self._path.getParent().suffix(f"/.{self._path.getName()}.draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._is_local and fs.rename(temp_path, self._path):
            return
        rename_enum = getattr(self._jvm, f"{fs_package}.Options$Rename")
        rename_options = SparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = getattr(self._jvm, f"{fs_package}.FileContext")
        context.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, self._path, rename_options
        )

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories that the caller created."""
        self._files.delete(self._path, True)

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        temp_dir = (self / name)._path
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return name

    def _without_checksums(self):
        """Return the raw file system, as a local file and its checksum can't be renamed atomically."""
        child_filesystems = (
            self._files.getChildFileSystems() if self._is_local else None
        )
        return self._files if child_filesystems is None else child_filesystems[0]
