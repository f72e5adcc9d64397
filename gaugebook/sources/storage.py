"""Folder operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder whose entries are addressed by relative path. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._entry("")).toString()

    @property
    def uri_path(self) -> str:
        """The folder's URI-encoded absolute path, without scheme and host."""
        return (
            self._files.makeQualified(self._entry("")).toUri().getRawPath().rstrip("/")
        )

    @property
    def block_bytes(self) -> int:
        return self._files.getDefaultBlockSize(self._entry(""))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def size(self, name: str) -> int:
        return self._files.getFileStatus(self._entry(name)).getLen()

    def modified(self, name: str) -> int:
        return self._files.getFileStatus(self._entry(name)).getModificationTime()

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._entry(pattern)))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        root_prefix = f"{self.uri.rstrip('/')}/"
        return sorted(
            {
                status.getPath().toString().removeprefix(root_prefix)
                for status in statuses
            }
        )

    def mark(self, name: str, content: str = "") -> None:
        """Create or overwrite a marker file, optionally with short text content."""
        with closing(self._files.create(self._entry(name), True)) as stream:
            stream.write(content.encode())

    def note(self, name: str) -> str:
        """Return the content of a marker file, or an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target_path = self._entry(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._entry(source), target_path
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")
