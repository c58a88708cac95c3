"""Atomic directory publishing on any file system that Spark can access.

Output is staged under ``_unfinished`` next to its destination and renamed into place when complete,
so readers never see partial output. The previous version is archived under ``_previous`` and can be
restored; individually replaced files are archived under ``_replaced``. Nothing is ever deleted.
Like Spark's streaming checkpoints, this relies on atomic renames.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_text(self, text: str = "") -> None:
        """Write a small text file at this path."""
        stream = self._files.create(self._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def holds(self, pattern: str) -> bool:
        """Check whether any entry in the directory matches a glob pattern."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._files.listStatus(self._location, glob_filter)) > 0

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._location).toString()

    def arrow_uri(self) -> str:
        """Return an absolute URI that ``pyarrow.fs`` can resolve on the driver and executors."""
        uri = self._files.makeQualified(self._location).toUri().toASCIIString()
        return re.sub(r"\As3a:", "s3:", uri)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of the directory, including subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, path: str) -> None:
        """Rename this file or directory to ``path``, which must not already exist."""
        target = Folder(self.spark, path)
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {path}")

    def draft(self) -> "Folder":
        """Return a unique staging location for this directory, hidden from readers."""
        return self._beside("_unfinished", suffix=f"-{uuid.uuid4().hex}")

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then replace this directory with the output."""
        staging_dir = self.draft()
        write_fn(staging_dir.path)
        if self.exists():
            archive = self._beside("_previous")
            archive.create()
            self.move_to(
                f"{archive.path}/{max(map(int, archive.names()), default=0) + 1:06d}"
            )
        staging_dir.move_to(self.path)

    def exchange(
        self, name: str, old_files: Sequence[str], write_fn: Callable[[str], None]
    ) -> None:
        """Replace ``old_files`` with the output of ``write_fn``, keeping all other files.

        This takes multiple renames, so the whole change is first committed to ``_pending/<name>``.
        If this run is interrupted after that, the next run to use the directory completes it.
        """

        def stage_change(staging_path: str) -> None:
            write_fn(f"{staging_path}/new")
            Folder(self.spark, staging_path).child("leaving").write_text(
                json.dumps(list(old_files))
            )

        self.child(f"_pending/{name}").publish(stage_change)
        self._complete_exchange()

    def published(self) -> "Folder | None":
        """Return the location of the latest complete version, or ``None`` if there is none.

        This is the directory itself, with any pending changes applied, unless ``publish`` was
        interrupted between its two renames.
        """
        if self.exists():
            if not self.is_file():
                self._complete_exchange()
            return self
        archive = self._beside("_previous")
        versions = archive.names()
        return archive.child(versions[-1]) if versions else None

    def _complete_exchange(self) -> None:
        def move(source: Folder, target: Folder) -> None:
            Folder(self.spark, posixpath.dirname(target.path)).create()
            source.move_to(target.path)

        for name in set(self.child("_pending").names()) - {"_unfinished"}:
            pending_dir = self.child(f"_pending/{name}")
            for file in json.loads(pending_dir.child("leaving").read_text()):
                if not pending_dir.child(f"old/{file}").exists():
                    move(self.child(file), pending_dir.child(f"old/{file}"))
            for entry in pending_dir.child("new")._absent_from(self):
                pending_dir.child(f"new/{entry}").move_to(self.child(entry).path)
            move(pending_dir, self._beside("_replaced", suffix=f"-{uuid.uuid4().hex}"))

    def _absent_from(self, other: "Folder") -> Iterator[str]:
        """Yield the relative paths of files and whole subdirectories missing from ``other``."""
        for name in self.names():
            if not other.child(name).exists():
                yield name
            elif not other.child(name).is_file():
                yield from (
                    f"{name}/{subpath}"
                    for subpath in self.child(name)._absent_from(other.child(name))
                )

    def _beside(self, sibling_dir: str, suffix: str = "") -> "Folder":
        parent, name = posixpath.split(self.path)
        return Folder(self.spark, posixpath.join(parent, sibling_dir, name + suffix))
