"""Expire superseded partitions that were written by the current run.

The library never deletes pre-existing table data, because it may be the only copy. However, a job
that repeatedly overwrites its own output must not fill the disk. The process therefore tracks
which partitions it wrote, and may delete those once it has replaced them.
"""

from __future__ import annotations

import time
from collections import defaultdict, deque
from datetime import timedelta

from bidlake.sources.locations import Location, OwnedFolder


class OwnedPartitions:
    """Tracks the live and superseded partitions that this run wrote to one table."""

    def __init__(self) -> None:
        self._live: dict[str, str] = {}
        self._replaced: deque[tuple[float, OwnedFolder]] = deque()

    def note_written(self, partition: Location) -> None:
        self._live[partition.uri] = partition.stamp()

    def holds(self, partition: Location) -> bool:
        """Return whether this run wrote the partition and it has not been modified since."""
        fingerprint = self._live.get(partition.uri)
        return (
            fingerprint is not None
            and partition.exists()
            and fingerprint == partition.stamp()
        )

    def note_replaced(self, backup: Location) -> None:
        """Record that an owned partition was moved to `backup`, in a dedicated parent folder."""
        self._replaced.append((time.monotonic(), OwnedFolder.written_at(backup)))

    def expire(self, retention: timedelta) -> None:
        cutoff = time.monotonic() - retention.total_seconds()
        while self._replaced and self._replaced[0][0] <= cutoff:
            _, backup = self._replaced.popleft()
            backup.remove()
            if not backup.parent.subfolder_names() and not backup.parent.file_names():
                OwnedFolder.written_at(backup.parent).remove()


_PARTITIONS_BY_TABLE: dict[str, OwnedPartitions] = defaultdict(OwnedPartitions)


def get_owned_partitions(table_root: Location) -> OwnedPartitions:
    return _PARTITIONS_BY_TABLE[table_root.uri]
