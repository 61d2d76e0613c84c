"""A Parquet table whose rows can change: touched parts are written anew, then all switch at once.

The rows lie in parts, named by a partition column. A change writes new files for the parts that
it touches and then a list that says which files each part has now. The list appears by one
rename, so readers see the table before the change or after it, never in between. A
change that stops halfway leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

#: Column that names a row's part.
PART = "part"


class VersionedTable:
    """The table at ``path``; one writer at a time, any number of readers."""

    #: Replaced files stay for so many further changes, which gives readers time to finish.
    KEEP = 3

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._own: set[str] = set()
        self._replaced: list[list[str]] = []

    def _file(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    @property
    def _files(self):
        return self._file("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of changes so far."""
        folder = self._file("versions")
        if not self._files.exists(folder):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of each part, as of a version or now."""
        version = self.version() if version is None else version
        if not version:
            return {}
        stream = self._files.open(self._file(f"versions/{version}"))
        try:
            lines = bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()
        return dict(line.split("\t") for line in lines)

    def read(self, parts: Iterable[str] | None = None, version: int | None = None) -> DataFrame | None:
        """The rows of the given parts, or of all; None if there are none."""
        folders = self.parts(version)
        chosen = folders.values() if parts is None else [folders[part] for part in sorted(set(parts)) if part in folders]
        paths = [f"{self.path}/{folder}" for folder in chosen]
        return self.spark.read.parquet(*paths) if paths else None

    def replace(self, rows: DataFrame, parts: Iterable[str] = ()) -> None:
        """Put ``rows`` in place of all rows of the parts that their column ``part`` names.

        ``parts`` names parts that are replaced even if they have no rows any more.
        """
        number, before = self.version() + 1, self.parts()
        folder = f"data/{number}-{self.spark._jvm.java.util.UUID.randomUUID()}"
        rows.write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        written = [status.getPath().getName() for status in self._files.listStatus(self._file(folder))]
        new = {name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in written if name.startswith(f"{PART}=")}
        gone = {part for part in parts if part in before and part not in new}
        if new or gone:
            self._switch(number, {part: where for part, where in (before | new).items() if part not in gone})
            self._own.update(new.values())
            self._tidy([before[part] for part in gone | new.keys() if part in before])

    def update(self, changes: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[str]:
        """Replace the parts that ``changes`` touch by ``merge(their rows, changes)``; returns their names."""
        changes = changes.persist()
        touched = sorted(row[0] for row in changes.select(PART).distinct().collect())
        if touched:
            self.replace(merge(self.read(touched), changes), touched)
        changes.unpersist()
        return touched

    def _switch(self, number: int, parts: dict[str, str]) -> None:
        draft, final = self._file(f"drafts/{number}-{self.spark._jvm.java.util.UUID.randomUUID()}"), self._file(f"versions/{number}")
        stream = self._files.create(draft)
        stream.write(bytearray("\n".join(f"{part}\t{folder}" for part, folder in sorted(parts.items())), "utf-8"))
        stream.close()
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another writer; version {number} exists")

    def _tidy(self, replaced: list[str]) -> None:
        """Delete replaced files that this object wrote, some changes later."""
        self._replaced.append([folder for folder in replaced if folder in self._own])
        if len(self._replaced) > self.KEEP:
            for folder in self._replaced.pop(0):
                self._files.delete(self._file(folder), True)
                self._own.discard(folder)
