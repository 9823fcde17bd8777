"""A journal of small progress records that persist across runs."""

from __future__ import annotations

import json
import threading

from partwise.runtime.paths import StoragePath


class JsonJournal:
    """An append-only journal stored as numbered JSON files in a folder on shared storage."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._files = [
            file for file in folder.children() if file.name.endswith(".json")
        ]
        self._lock = threading.Lock()

    def __len__(self) -> int:
        return len(self._files)

    def __getitem__(self, index: int):
        return json.loads(self._files[index].read_text())

    def read(self) -> list:
        """Return all entries, oldest first."""
        return list(self)

    def add(self, entry: object) -> None:
        with self._lock:
            name = f"{len(self._files):012d}.json"
            self._folder.publish_text(name, json.dumps(entry))
            self._files.append(self._folder / name)
