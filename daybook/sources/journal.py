"""A commit log of small JSON entries that records completed work."""

import bisect
import json
from typing import Any

from daybook.sources.storage import Location


class Journal:
    """A directory of log entries numbered from 0. Assumes a single writer at a time."""

    def __init__(self, folder: Location):
        self._folder = folder
        self.length = self._find_length()

    def read(self, index: int) -> dict[str, Any]:
        """Return the entry at ``index``."""
        return json.loads((self._folder / _file_name(index)).first_line())

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return self.read(self.length - 1) if self.length else {}

    def append(self, entry: dict[str, Any]) -> None:
        """Append an entry atomically. Fails if another job has appended in the meantime."""
        self._folder.add_file(_file_name(self.length), json.dumps(entry))
        self.length += 1

    def _find_length(self) -> int:
        """Binary search for the first unused index; long streams leave too many files to list."""

        def is_unused(index: int) -> bool:
            return not (self._folder / _file_name(index)).exists()

        upper_bound = 1
        while not is_unused(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_unused
        )


def _file_name(index: int) -> str:
    return f"{index:012d}.json"
