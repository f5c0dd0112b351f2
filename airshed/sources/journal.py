"""Crash-safe commit protocol for file-based tables.

New files are written once to a staging directory next to the table, then moved into place. The
table is not modified until the staging write succeeds. While files are being moved, the commit is
pending; if it is interrupted, the next writer completes it.

Replaced files are deleted only if this process wrote them. Otherwise they are moved to the
journal's ``retired`` directory, which the table's owner can purge at any time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from uuid import uuid4

from airshed.sources.files import Location, ManagedDirectory

# Sentinel for the table root in the list of subdirectories that a commit replaces.
WHOLE_TABLE = ""

_PENDING_STATES = ("ready", "cleared")
_files_written_here: set[str] = set()


class UnfinishedTableError(RuntimeError):
    """Raised when a table has a pending commit, so a read could miss rows."""


class Journal:
    """A commit journal stored in ``<table>.journal``. Supports only one writer at a time."""

    def __init__(self, table: Location) -> None:
        self._table = table
        self._folder = Location(table.spark, f"{table.path}.journal", beside=table)

    def version(self) -> str | None:
        """Return the version ID, which changes on every commit."""
        return self._state().get("version")

    def generation(self) -> str | None:
        """Return the generation ID, which changes on every full table overwrite."""
        return self._state().get("generation")

    def has_applied(self, change_id: str | None) -> bool:
        """Return whether ``change_id`` is its writer's most recent commit.

        The writer is identified by the part of ``change_id`` before the last slash.
        """
        return (
            change_id is not None
            and self._state().get(_writer_key(change_id)) == change_id
        )

    def require_finished(self) -> None:
        if self._pending():
            raise UnfinishedTableError(
                f"{self._table.path} is being changed; if its job has stopped, run it again"
            )

    def recover(self) -> None:
        """Complete any commit that was interrupted while moving files."""
        for staging_dir in self._pending():
            self._publish(staging_dir)
            staging_dir.move_to(self._folder / f"retired/{uuid4().hex}")

    def change(
        self,
        stage_files: Callable[[Location], Collection[str]],
        change_id: str | None = None,
    ) -> None:
        """Stage new files and commit them to the table.

        ``stage_files`` writes to the given directory and returns the subdirectory names to replace.
        """
        staging_dir = ManagedDirectory(self._folder / "staged", "change")
        try:
            replaced_dirs = sorted(stage_files(staging_dir / "new"))
        except BaseException:
            staging_dir.remove()
            raise
        state = self._state() | {"version": uuid4().hex}
        if WHOLE_TABLE in replaced_dirs:
            state["generation"] = state["version"]
        if change_id is not None:
            state[_writer_key(change_id)] = change_id
        _files_written_here.update(_list_data_files(staging_dir / "new"))
        (staging_dir / "plan").write_text(
            json.dumps({"replaced": replaced_dirs, "state": state})
        )
        (staging_dir / "plan").move_to(staging_dir / "ready")
        self._publish(staging_dir)

        old_files = _list_data_files(staging_dir / "old")
        if not old_files <= _files_written_here:
            (staging_dir / "old").move_to(self._folder / f"retired/{state['version']}")
        _files_written_here.difference_update(old_files)
        staging_dir.remove()

    def _publish(self, staging_dir: Location) -> None:
        """Move the old files out, then the new files in, renaming the plan file to track progress."""
        ready_marker = staging_dir / "ready"
        cleared_marker = staging_dir / "cleared"
        if ready_marker.exists():
            for name in json.loads(ready_marker.read_text())["replaced"]:
                if (self._table / name).exists():
                    (self._table / name).move_to(staging_dir / "old" / name)
            ready_marker.move_to(cleared_marker)
        _move_into(staging_dir / "new", self._table)
        (self._folder / "state").write_text(
            json.dumps(json.loads(cleared_marker.read_text())["state"])
        )
        cleared_marker.move_to(staging_dir / "done")

    def _pending(self) -> list[Location]:
        staging_root = self._folder / "staged"
        staging_dirs = (staging_root / name for name in staging_root.children())
        return [
            path
            for path in staging_dirs
            if any((path / marker).exists() for marker in _PENDING_STATES)
        ]

    def _state(self) -> dict[str, str]:
        return json.loads((self._folder / "state").read_text() or "{}")


def _writer_key(change_id: str) -> str:
    return f"last change of {change_id.rpartition('/')[0]}"


def _list_visible_entries(directory: Location) -> list[str]:
    return [name for name in directory.children() if not name.startswith(("_", "."))]


def _list_data_files(directory: Location) -> set[str]:
    """Return the relative paths of the data files in a directory and its partitions."""
    paths = set()
    for name in _list_visible_entries(directory):
        paths |= (
            {f"{name}/{file}" for file in _list_visible_entries(directory / name)}
            if "=" in name
            else {name}
        )
    return paths


def _move_into(source: Location, target: Location) -> None:
    if not target.exists():
        source.move_to(target)
        return
    for name in _list_visible_entries(source):
        _move_into(source / name, target / name)
