"""A bounded cache for per-word work inside Python workers."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Maps a key to ``compute(key)``, remembering at most ``size`` results.

    Words of a corpus repeat, so most look-ups never leave the dictionary. When it is
    full it starts afresh from ``fixed``; results don't depend on what it holds.
    """

    def __init__(self, compute: Callable[[Any], Any], size: int, fixed: dict | None = None):
        super().__init__(fixed or {})
        self.compute, self.fixed = compute, fixed or {}
        self.size = size + len(self.fixed)

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
            self.update(self.fixed)
        value = self[key] = self.compute(key)
        return value
