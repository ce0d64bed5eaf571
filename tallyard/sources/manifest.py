"""Manifest-based atomic commits for file-backed tables.

Spark writes each change to a new directory. A small versioned manifest, committed by a single
rename, then lists the directories that make up the table. Readers always see a complete snapshot,
and no manifest references a partial write. Nothing is overwritten or deleted. Each table supports
one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tallyard.sources.tree import FileTree

# Partition column that identifies which write produced a directory.
WRITE_COLUMN = "written_as"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``batch_id`` is the last committed micro-batch, or -1 if there is none."""

    number: int
    schema: StructType
    folders: list[str]
    batch_id: int


class Manifests(FileTree):
    """Reads and commits version manifests for the table at ``root``."""

    def latest(self) -> TableVersion | None:
        """Return the latest version, if any, using binary search instead of a directory listing."""
        upper_bound = 1
        while self.exists(_manifest_path(upper_bound)):
            upper_bound *= 2
        count = bisect_left(
            range(upper_bound), True, key=lambda n: not self.exists(_manifest_path(n))
        )
        if not count:
            return None
        fields = json.loads(self.read_text(_manifest_path(count - 1)))
        return TableVersion(
            **{**fields, "schema": StructType.fromJson(fields["schema"])}
        )

    def new_folder(self, parent: TableVersion | None) -> str:
        """Return a unique directory name for the write after ``parent``. Names sort by version."""
        return f"{WRITE_COLUMN}=v{_next_version_number(parent):010d}-{uuid.uuid4().hex}"

    def publish(
        self,
        parent: TableVersion | None,
        schema: StructType,
        folders: list[str],
        batch_id: int | None = None,
    ) -> None:
        """Make ``folders`` the version after ``parent``; fail if another writer got there first."""
        if batch_id is None:
            batch_id = parent.batch_id if parent else -1
        number = _next_version_number(parent)
        fields = dict(
            number=number, schema=schema.jsonValue(), folders=folders, batch_id=batch_id
        )
        temp_path = f"_versions/.{uuid.uuid4().hex}"
        self.write_text(temp_path, json.dumps(fields))
        try:
            self.rename(temp_path, _manifest_path(number))
        except FileExistsError:
            raise RuntimeError(f"another writer has changed {self.root}") from None


def _manifest_path(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _next_version_number(parent: TableVersion | None) -> int:
    return parent.number + 1 if parent else 0
