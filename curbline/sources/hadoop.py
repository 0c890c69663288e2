"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileStore:
    """Lists, renames and mounts files on the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._api = spark._jvm.org.apache.hadoop.fs
        self._path = self._api.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)
        self.uri = self._system.makeQualified(self._path(root)).toString()

    @property
    def plain_path(self) -> str:
        """The root's absolute path, without scheme and host."""
        return self._path(self.uri).toUri().getPath()

    @property
    def is_file(self) -> bool:
        """Whether the root is a single file."""
        return self._system.getFileStatus(self._path(self.uri)).isFile()

    def lies_within(self, other: "FileStore") -> bool:
        """Return whether this store's root equals or is nested under the root of ``other``."""
        return f"{self.uri}/".startswith(f"{other.uri.rstrip('/')}/")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def file_sizes(self) -> dict[str, int]:
        """Return all file sizes, keyed by relative path, or by name if the root is a file."""
        sizes, folders = {}, [("", self._path(self.uri))]
        for prefix, folder in folders:
            for entry in self._system.listStatus(folder):
                path = entry.getPath()
                if entry.isDirectory():
                    folders.append((f"{prefix}{path.getName()}/", path))
                else:
                    sizes[prefix + path.getName()] = entry.getLen()
        return sizes

    def partition_numbers(self, folder: str, column: str) -> list[int]:
        """List a directory's values for an integer partition column, in ascending order."""
        partition_specs = (name.partition("=") for name in self.names(folder))
        return sorted(int(value) for key, _, value in partition_specs if key == column)

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._system.mkdirs(self._path(folder))

    def view(
        self, paths_by_alias: Mapping[str, str]
    ) -> tuple[list[str], dict[str, str]]:
        """Return paths that expose each file under its alias, and reader options to resolve them.

        The options define a ViewFs mount table, so nothing is written. Aliases must be lowercase.
        """
        mount_table = uuid.uuid4().hex
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": self._path(path)
            .toUri()
            .toString()
            for alias, path in paths_by_alias.items()
        }
        # Disable the inner cache, or each view opens its own client for the underlying file system.
        options = links | {"fs.viewfs.enable.inner.cache": "false"}
        return [f"viewfs://{mount_table}/{alias}" for alias in paths_by_alias], options

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, overwriting any existing file at ``target``."""
        options = self._gateway.new_array(self._api.Options.Rename, 1)
        options[0] = self._api.Options.Rename.OVERWRITE
        context = self._api.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)


class WorkingFolder(FileStore):
    """A unique staging directory for this run, and the only place files are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.token = uuid.uuid4().hex
        self.path = f"{prefix}{self.token}"
        super().__init__(spark, self.path)

    def remove(self, relative_path: str = "") -> bool:
        """Delete an entry (by default the whole directory) and return whether it is now absent."""
        target_path = f"{self.path}/{relative_path}"
        self._system.delete(self._path(target_path), True)
        return not self.exists(target_path)

    def swap_in(self, relative_path: str, folder: str) -> None:
        """Replace ``folder`` with a subdirectory, keeping a backup at ``<folder>.replaced-*``."""
        backup_path = f"{folder}.replaced-{self.token}"
        try:
            if self.exists(folder):
                self.move(folder, backup_path)
            self.move(f"{self.path}/{relative_path}", folder)
        finally:
            if self.exists(backup_path) and not self.exists(folder):
                self.move(backup_path, folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` when the block exits successfully.

    The existing directory stays readable until then and is never deleted. If ``folder`` doesn't
    exist, it is yielded directly to avoid a rename, which is a copy on object stores.
    """
    target_path = folder.rstrip("/")
    staging = WorkingFolder(spark, f"{target_path}.working-")
    if not staging.exists(target_path):
        yield target_path
        return
    try:
        yield f"{staging.path}/ready"
        staging.swap_in("ready", target_path)
        spark.catalog.refreshByPath(target_path)
    finally:
        staging.remove()
