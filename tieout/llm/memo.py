"""Bounded per-task memoization for computations on frequent words."""

from collections.abc import Callable
from typing import Any

MAX_ENTRIES = 400_000
MAX_KEY_LENGTH = 64


class MemoCache(dict):
    """Memoizes a function of a string or tuple. Long keys are not cached, and the cache is cleared when full."""

    def __init__(self, function: Callable[[Any], Any]):
        self.function = function

    def __missing__(self, key: str | tuple) -> Any:
        result = self.function(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= MAX_ENTRIES:
                self.clear()
            self[key] = result
        return result
