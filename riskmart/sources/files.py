"""Lightweight metadata operations on any file system that Spark can read."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

_SMALL_FILE_COUNT = 16


class Location:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        paths = self._file_util().stat2Paths(fs.listStatus(path))
        return sorted(entry.getName() for entry in paths)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._status().isFile()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        fs, path = self._resolve()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def copy_to(self, target: "Location") -> None:
        """Copy a file or directory of modest size, such as a saved model."""
        fs, path = self._resolve()
        copy_args = (fs, path, *target._resolve(), False, False, fs.getConf())
        if not self._file_util().copy(*copy_args):
            raise OSError(f"could not copy {self.path} to {target.path}")

    def _status(self):
        fs, path = self._resolve()
        return fs.getFileStatus(path)

    def _file_util(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def fingerprint(locations: Sequence[Location]) -> list:
    """Fingerprint the path, size and modification time of all files at or under the locations.

    A small number of files is listed on the driver. Larger listings run in parallel in Spark.
    """
    statuses = []
    for location in locations[: _SMALL_FILE_COUNT + 1]:
        fs, path = location._resolve()
        listing = fs.listFiles(path, True)
        while len(statuses) <= _SMALL_FILE_COUNT and listing.hasNext():
            statuses.append(listing.next())
    if max(len(statuses), len(locations)) <= _SMALL_FILE_COUNT:
        return sorted(
            (str(s.getPath()), s.getLen(), s.getModificationTime()) for s in statuses
        )
    reader = (
        locations[0].spark.read.format("binaryFile").option("recursiveFileLookup", True)
    )
    files = reader.load([location.path for location in locations])
    checksum = "bit_xor(xxhash64(path, length, modificationTime))"
    return list(files.selectExpr("count(*)", checksum).first())
