"""Atomic commits to an output folder.

Spark's overwrite mode deletes the old data before writing the new. Here every write goes to a new
subfolder and becomes visible only when a numbered manifest in `_versions` references it. Failed
writes are never visible, and commits leave the files of concurrent readers intact.
"""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from remitlens.errors import TableStateError
from remitlens.sources.filesystem import Location

WRITE_ID = "write_id"


class VersionedFolder:
    """A snapshot of a folder's latest version when opened, advanced only by its own commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._notes = self.root / "_versions"
        manifests = [name for name in self._notes.names() if name.endswith(".json")]
        manifest = (
            json.loads((self._notes / manifests[-1]).read_text()) if manifests else {}
        )
        self.version: int = manifest.get("version", 0)
        self.live: list[str] = manifest.get("live", [])
        self.properties: dict[str, Any] = manifest.get("properties", {})

    def new_subfolder(self) -> str:
        """Reserve a unique subfolder name for a write."""
        return self.root.claim_new_name(f"{WRITE_ID}=v{self.version + 1}")

    def commit(self, live: Sequence[str], **properties: Any) -> None:
        """Atomically set the `live` subfolders and update the properties."""
        version = self.version + 1
        properties = {**self.properties, **properties}
        manifest = json.dumps(
            {"version": version, "live": list(live), "properties": properties}
        )
        try:
            self._note(version).create_text(manifest)
        except FileExistsError as error:
            raise TableStateError(
                f"{self.root} was changed by another job meanwhile"
            ) from error
        self.version, self.live, self.properties = version, list(live), properties

    def on_disk(self) -> list[str]:
        """List all write folders, live or not, expanding partitioned ones into their partitions."""
        return [
            folder
            for write in self.root.names()
            if write.startswith(f"{WRITE_ID}=")
            for folder in [
                f"{write}/{name}" for name in (self.root / write).names() if "=" in name
            ]
            or [write]
        ]

    def unused(self) -> list[str]:
        """List the paths this version doesn't reference, for use by a retention policy."""
        return [f"{self.root}/{folder}" for folder in self._other_than(self.live)]

    def expire(self, kept_versions: int = 0) -> None:
        """Delete this run's obsolete writes, retaining this version and `kept_versions` before it.

        Writes from earlier runs are never deleted; `unused` lists them.
        """
        if (min_version := self.version - kept_versions) < 1:
            return
        for folder in self._other_than(
            json.loads(self._note(min_version).read_text())["live"]
        ):
            if version_of(folder) <= min_version:
                (self.root / folder).remove_if_own()

    def _note(self, version: int) -> Location:
        return self._notes / f"{version:010d}.json"

    def _other_than(self, live: Sequence[str]) -> list[str]:
        """List folders on disk that aren't in `live`. A fully unreferenced write is one entry."""
        live_writes = {folder.partition("/")[0] for folder in live}
        unused = (
            (folder.partition("/")[0], folder) for folder in {*self.on_disk()} - {*live}
        )
        return sorted(
            {folder if write in live_writes else write for write, folder in unused}
        )


def version_of(subfolder: str) -> int:
    """Parse the version number from a subfolder name."""
    return int(subfolder.removeprefix(f"{WRITE_ID}=v").partition("-")[0])


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Call `write_fn` with a new path, commit it as the content of `folder`, and return it."""
    target = VersionedFolder(spark, folder)
    subfolder = target.new_subfolder()
    write_fn(f"{target.root}/{subfolder}")
    target.commit([subfolder])
    return f"{target.root}/{subfolder}"


def resolve_published_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, or `folder` itself if it is unversioned."""
    target = VersionedFolder(spark, folder)
    return f"{target.root}/{target.live[0]}" if target.live else str(target.root)
