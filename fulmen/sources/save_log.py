"""A transaction log for atomically replacing multiple items in a folder.

A save first stages all its items in `_saves/<id>/new`. It then records their names in a `_pending` marker, swaps each
with the live item by renaming, and clears the marker. While the marker exists, readers are directed to the previous
versions, and the next save starts by rolling back to them. Nothing is deleted: replaced items remain in
`_saves/<id>/old`, where they can be compared with later versions or restored.

Saves may stage concurrently, but commits must be serialized. A lock enforces this between threads of one process;
there is no locking across processes.
"""

import json
import posixpath
import threading
import uuid
from collections.abc import Iterable, Iterator, Set
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from fnmatch import fnmatchcase
from functools import cache

from pyspark.sql import SparkSession

from fulmen.sources.workspace import (
    Folder,
    glob_paths,
    read_text,
    generate_run_id,
    write_text,
)

_PENDING = "_pending"
_commit_lock = threading.Lock()


@dataclass(frozen=True)
class _Transaction:
    save_id: str
    replaced: list[str]
    added: list[str]

    def place(self, *names: str) -> str:
        return "/".join(("_saves", self.save_id, *names))


class TransactionLog:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)

    def begin(self) -> str:
        """Roll back any interrupted save and return a new save ID."""
        with self.turn():
            return f"{generate_run_id()}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Hold the commit lock so that no other thread modifies the folder, first rolling back any pending save."""
        with _commit_lock:
            if interrupted := self._noted(_PENDING):
                self._undo(interrupted)
            yield

    def staging_path(self, save_id: str) -> str:
        return f"{self._path}/{_Transaction(save_id, [], []).place('new')}"

    def commit(self, save_id: str, items: Iterable[str]) -> None:
        """Replace the live items with the staged ones. The caller must hold the commit lock via `turn()`."""
        staged = set(items)
        live = set(self._folder.names())
        txn = _Transaction(save_id, sorted(staged & live), sorted(staged - live))
        write_text(
            self._spark, f"{self._path}/{txn.place('planned')}", json.dumps(asdict(txn))
        )
        self._folder.make(txn.place("old"))
        self._folder.rename(txn.place("planned"), _PENDING)
        for item in txn.replaced:
            self._folder.rename(item, txn.place("old", item))
            self._folder.rename(txn.place("new", item), item)
        for item in txn.added:
            self._folder.rename(txn.place("new", item), item)
        self._folder.rename(_PENDING, txn.place(f"done-{generate_run_id()}"))

    def last_exchange(self) -> dict[str, str | None]:
        """Map each item written by the last committed save to the path of its previous version, or None if new."""
        if not (marker := self._last_note()):
            return {}
        txn = self._noted(marker)
        return dict.fromkeys(txn.added) | {
            item: f"{self._path}/{txn.place('old', item)}" for item in txn.replaced
        }

    def take_back(self, live_save_ids: Set[str]) -> list[str]:
        """Roll back the last save by marking it pending again, and return its items. Must be called inside `turn()`."""
        if not (marker := self._last_note()):
            raise FileNotFoundError(f"{self._path} has no save to take back")
        txn = self._noted(marker)
        if any(
            save_id > txn.save_id
            for save_id in live_save_ids - set(self._folder.names("_saves"))
        ):
            raise FileNotFoundError(f"{self._path} no longer keeps its last save")
        if missing_backups := set(txn.replaced) - set(
            self._folder.names(txn.place("old"))
        ):
            raise FileNotFoundError(
                f"{self._path} no longer keeps the earlier {', '.join(sorted(missing_backups))}"
            )
        self._folder.rename(marker, _PENDING)
        self._undo(txn)
        return txn.replaced + txn.added

    def settled(self) -> dict[str, str] | None:
        """Return the path of each item's last committed version if a save is pending, otherwise None."""
        if not (pending := self._noted(_PENDING)):
            return None
        live = {item: item for item in set(self._folder.names()) - set(pending.added)}
        backups = {
            item: pending.place("old", item)
            for item in self._folder.names(pending.place("old"))
        }
        return {
            item: f"{self._path}/{relative_path}"
            for item, relative_path in (live | backups).items()
        }

    def _noted(self, marker: str) -> _Transaction | None:
        content = read_text(self._spark, f"{self._path}/{marker}")
        return _Transaction(**json.loads(content)) if content else None

    def _last_note(self) -> str | None:
        """Return the marker of the last committed save not rolled back. Commit order may differ from start order."""
        markers = (
            path.split("/")[-3:]
            for path in glob_paths(self._spark, f"{self._path}/_saves/*/done*")
        )
        return (
            "/".join(max(markers, key=lambda path_parts: path_parts[::-1], default=()))
            or None
        )

    def _undo(self, txn: _Transaction) -> None:
        backups = self._folder.names(txn.place("old"))
        for item in filter(self._folder.holds, txn.added + backups):
            self._folder.rename(item, txn.place("new", item))
        for item in backups:
            self._folder.rename(txn.place("old", item), item)
        self._folder.rename(_PENDING, txn.place("undone"))


def resolve_committed_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Resolve store or data set paths (`<key>=<name>` or a glob pattern) for reading, excluding uncommitted saves."""
    get_committed_items = cache(
        lambda store: (
            None
            if store.endswith(".parquet")
            else TransactionLog(spark, store or ".").settled()
        )
    )
    resolved = []
    for path in map(str, paths):
        store, pattern = posixpath.split(path.rstrip("/"))
        if "=" not in pattern:
            store, pattern = path, "*=*"
        items = get_committed_items(store)
        resolved += (
            [path]
            if items is None
            else [
                item_path
                for item, item_path in items.items()
                if fnmatchcase(item, pattern)
            ]
        )
    return resolved
