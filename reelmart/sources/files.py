"""A minimal wrapper around the Hadoop FileSystem API, for any file system Spark supports."""

import json
import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a Spark path: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path)

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as Spark reports input files."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def move_to(self, destination: "Location") -> None:
        """Rename this path to ``destination``, which must not exist yet."""
        if destination.exists():
            raise FileExistsError(destination.path)
        self._system.mkdirs(destination._path.getParent())
        if not self._system.rename(self._path, destination._path):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        if not self.exists():
            raise FileNotFoundError(f"there is no file {self.path}")
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Read a record written by :meth:`create_json`."""
        return json.loads(self.read_text())

    def create_json(self, record: dict) -> None:
        """Atomically write a small record to a new JSON file."""
        temp_file = Location(
            self._spark, f"{posixpath.dirname(self.path)}/_draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedDirectory(Location):
    """A uniquely named directory owned by this run. No other location supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. It must already exist."""
        self._system.deleteOnExit(self._path)
