"""Results that a task process keeps for texts it has met before, and how it gets new ones."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

from tokenizers import Tokenizer

# A task has one core, and each further thread of the tokenizers library keeps memory of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Texts that the library encodes at once; it takes about a kilobyte for each.
_AT_ONCE = 2048

#: What an entry takes besides its characters and bytes.
_ENTRY = 190


class Memory(dict):
    """Results by key, about limit bytes of them; beyond that only those of the latest keys stay."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.used = limit, 0

    def learn(self, keys: set[str], results: Callable[[list[str]], Iterable[tuple[str, bytes]]]) -> None:
        """Make sure that all keys are held; results gives (key, result) for those that aren't.

        One call's keys are held together whatever they take, so calls should
        cover a bounded piece of text.
        """
        if self.used > self.limit:
            kept = {k: self[k] for k in keys if k in self}
            self.clear()
            self.used = 0
            self._add(kept.items())
        self._add(results(list(keys.difference(self))))

    def _add(self, items: Iterable[tuple[str, bytes]]) -> None:
        for k, v in items:
            self[k] = v
            self.used += len(k) + len(v) + _ENTRY


def encoded(tokenizer: Tokenizer, texts: list[str]) -> Iterator[tuple[str, list[int]]]:
    """Each text with its ids, without special tokens."""
    for some in batched(texts, _AT_ONCE):
        yield from zip(some, (e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)))
