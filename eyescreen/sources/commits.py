"""Atomic commits to a plain folder.

Each write goes to a new numbered subfolder and is committed once its marker file, which holds JSON metadata, exists.
Partial writes are invisible to readers, and existing data is never modified or deleted. Any number of jobs may read
concurrently. If two jobs write concurrently, one fails with :class:`WriteConflict`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from eyescreen.sources.filesystem import Location

_COMMIT_NAME_PATTERN = re.compile(r"(?P<number>\d{8})-(?P<kind>full|part|claim)")
_MARKER = "_COMMITTED"


class WriteConflict(RuntimeError):
    """Raised on a concurrent write to the same folder. The failed write is not visible and is safe to retry."""


@dataclass(frozen=True)
class Commit:
    """A single write. A full commit replaces all earlier commits; an incremental commit appends to them."""

    path: str
    number: int
    is_full: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class CommitFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[Commit] = []
        self._last_number = 0

    def _named(self, number: int, is_full: bool) -> Commit:
        return Commit(
            f"{self.path}/{number:08d}-{'full' if is_full else 'part'}", number, is_full
        )

    def _claim(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/{number:08d}-claim")

    def _marker(self, commit: Commit) -> Location:
        return Location(self.spark, f"{commit.path}/{_MARKER}")

    def _all(self) -> list[Commit]:
        """List all commits. Numbers are consecutive, so the listing is cached until another job claims the next one."""
        has_last_folder = self._known and self._known[-1].number == self._last_number
        if not has_last_folder or self._claim(self._last_number + 1).exists():
            matches = list(
                filter(
                    None,
                    map(
                        _COMMIT_NAME_PATTERN.fullmatch,
                        Location(self.spark, self.path).names(),
                    ),
                )
            )
            commit_matches = (match for match in matches if match["kind"] != "claim")
            self._known = [
                self._named(int(match["number"]), match["kind"] == "full")
                for match in commit_matches
            ]
            self._last_number = max(
                (int(match["number"]) for match in matches), default=0
            )
        return self._known

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first, checking each marker file lazily."""
        return (
            commit for commit in reversed(self._all()) if self._marker(commit).exists()
        )

    def latest(self) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(self.newest_first(), None)

    def live(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first.

        These are the latest commit and those listed under ``folders`` in its metadata. Without that key, they are all
        commits from the last full commit onward.
        """
        if not (latest := self.latest()):
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        if "folders" in (metadata := self.note(latest)):
            referenced_names = {
                latest.name,
                *(folder.partition("/")[0] for folder in metadata["folders"]),
            }
            return [commit for commit in self._all() if commit.name in referenced_names]
        commits = []
        for commit in self.newest_first():
            commits.append(commit)
            if commit.is_full:
                break
        return commits[::-1]

    def obsolete(self) -> list[str]:
        """Return superseded or abandoned commit paths, which no new reader will open, for a retention job to delete."""
        live_numbers = {commit.number for commit in self.live()}
        latest = max(live_numbers)
        return [
            commit.path
            for commit in self._all()
            if commit.number < latest and commit.number not in live_numbers
        ]

    def note(self, commit: Commit) -> dict:
        """Read the metadata from a commit's marker file."""
        return json.loads(self._marker(commit).read())

    @contextmanager
    def commit(
        self, *, full: bool, after: Commit | None, note: dict | None = None
    ) -> Iterator[Commit]:
        """Yield a new commit to write to, and publish it on success with the final state of ``note`` as its metadata.

        ``after`` is the latest commit the writer has seen. Raises :class:`WriteConflict` if another commit has since
        completed, or if another write started after this one, because that writer treats this commit as abandoned.
        """
        conflict = WriteConflict(
            f"Another job is writing to {self.path}. Run this one again when it is done."
        )
        if (
            self.latest() != after
            or not self._claim(self._last_number + 1).create_if_missing()
        ):
            raise conflict
        self._last_number += 1
        self._known.append(commit := self._named(self._last_number, full))
        yield commit
        # Write to a temporary file and rename it, or a crash could leave an empty marker that looks like a commit.
        temp_marker = Location(self.spark, f"{commit.path}/{_MARKER}.draft")
        temp_marker.create(json.dumps(note or {}).encode())
        if self.latest() != after or self._last_number != commit.number:
            raise conflict
        temp_marker.rename(self._marker(commit))
