"""Memoization for hot loops, where the overhead of ``functools.lru_cache`` cancels its benefit."""

from __future__ import annotations

from collections.abc import Callable, Hashable

MAX_ENTRIES = 300_000
MAX_KEY_CHARACTERS = 64


class MemoCache(dict):
    """A dict that caches ``compute(key)`` on a miss. Clears when full; skips long string keys."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= MAX_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= MAX_KEY_CHARACTERS:
            self[key] = value
        return value
