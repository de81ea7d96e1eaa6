"""The commit history of a versioned table.

A commit is a directory ``v<number>`` containing its data files and commit metadata. It is staged
under a hidden name and published with a single rename, so commits are atomic and only one writer
can claim each version. This requires storage with atomic directory renames, such as HDFS, ABFS
or a POSIX file system.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import lru_cache

from tierlake.sources.folders import StorageFolder

# Every Nth commit lists all live files, which bounds how much of the log a reader must replay.
FULL_LIST_INTERVAL = 50

Files = dict[str, int]
"""File sizes in bytes, keyed by path relative to the table root."""


class UnknownVersion(IndexError):
    """The table has no version for the requested number or timestamp."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Its live files are ``added`` plus ``carried``; if ``carried`` is None, the previous version's
    files minus ``removed`` are used in its place. ``marks`` holds each writer's last committed
    sequence number, and ``committed_at`` is in Unix epoch seconds.
    """

    version: int
    operation: str
    committed_at: float
    schema: dict
    day_column: str | None = None
    writer: str | None = None
    note: str | None = None
    marks: dict[str, int] = field(default_factory=dict)
    changes_files: bool = True
    added: Files = field(default_factory=dict)
    removed: list[str] = field(default_factory=list)
    carried: Files | None = None

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self.schema["fields"]]


def exclude_files(files: Files, paths: Iterable[str]) -> Files:
    """Return ``files`` without the given paths."""
    excluded_paths = set(paths)
    return {path: size for path, size in files.items() if path not in excluded_paths}


def commit_folder(version: int) -> str:
    """Return a version's directory name, zero-padded so that names sort in version order."""
    return f"v{version:010d}"


def file_version(path: str) -> int:
    """Return the version that wrote a data file."""
    return int(path.partition("/")[0].removeprefix("v"))


def file_day(path: str) -> str | None:
    """Return a data file's UTC partition day as an ISO date, or None if it is unpartitioned."""
    match = re.search(r"/file_day=([^/]+)/", path)
    return match and match[1]


class CommitLog:
    """A table's commit log. Commits are immutable and numbered consecutively from 0."""

    def __init__(self, folder: StorageFolder) -> None:
        self._folder = folder
        self._known = 0
        self._load = lru_cache(FULL_LIST_INTERVAL)(self._load)

    def __len__(self) -> int:
        """Count commits by exponential search, since listing a long history would be slow."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(commit_folder(version))

        low, step = self._known, 1
        while not is_missing(low + step - 1):
            low, step = low + step, 2 * step
        self._known = count = low + bisect_left(
            range(low, low + step - 1), True, key=is_missing
        )
        return count

    def __getitem__(self, version: int) -> Commit:
        if not 0 <= version < self._known and not 0 <= version < len(self):
            raise UnknownVersion(f"{self._folder.path} has no version {version}")
        return self._load(version)

    def _load(self, version: int) -> Commit:
        return Commit(
            **self._folder.read_json(f"{commit_folder(version)}/_commit.json")
        )

    def latest(self) -> Commit | None:
        count = len(self)
        return self[count - 1] if count else None

    def version_at(self, as_of: datetime) -> int:
        """Return the latest version committed at or before ``as_of``."""
        count = bisect_right(
            self, as_of.timestamp(), key=lambda commit: commit.committed_at
        )
        if not count:
            raise UnknownVersion(f"{self._folder.path} had no version yet at {as_of}")
        return count - 1

    def live_files(self, commit: Commit) -> Files:
        """Return the files in the table's snapshot at a commit."""
        log_entries = [commit]
        while log_entries[-1].carried is None:
            log_entries.append(self[log_entries[-1].version - 1])
        files = dict(log_entries[-1].carried)
        for entry in reversed(log_entries):
            files |= entry.added
        return exclude_files(
            files, (path for entry in log_entries for path in entry.removed)
        )

    def publish(self, staging_dir: str, commit: Commit) -> bool:
        """Publish a staged commit. Return False if another writer claimed the version first."""
        self._folder.write_json(f"{staging_dir}/_commit.json", asdict(commit))
        return self._folder.claim(staging_dir, commit_folder(commit.version))
