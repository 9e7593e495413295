"""Token ids of whole texts, with the ids of frequent words remembered."""

from __future__ import annotations

import os
import re
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
from tokenizers import Tokenizer

#: A text may be cut before any blank that a word follows: the tokenizers used
#: here drop white space or attach a single blank to the word behind it, so no
#: token reaches over such a place.
_CUT = re.compile(r" (?=\S)")
_OTHER_BLANK = re.compile(r" (?!\S)")
_REMEMBERED = 600_000
_LONGEST = 64
_TOGETHER = 256


class TextEncoder:
    """Encodes texts piece by piece; equal pieces are tokenized once.

    Strings of special tokens inside a text are ordinary text.  Pieces are
    remembered in two generations of at most ``_REMEMBERED``: when the younger is
    full it becomes the older, whose pieces return as they are used again.
    """

    def __init__(self, definition: str):
        self._plain = Tokenizer.from_str(definition)
        self._plain.encode_special_tokens = True
        self._marked = Tokenizer.from_str(definition)
        special = {i: t.content for i, t in self._marked.get_added_tokens_decoder().items() if t.special}
        self._specials, (self._mark, self._between) = list(special.values()), next(iter(special.items()), (None, None))
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        first, *pieces = _CUT.split(text) if _OTHER_BLANK.search(text) else text.split(" ")
        if len(self._young) > _REMEMBERED:
            self._young, self._old = {}, self._young
        young, old = self._young, self._old
        absent = {p for p in pieces if p not in young}
        if absent:
            young.update((p, old[p]) for p in absent if p in old)
            self._learn([p for p in absent if p not in young])
        ids = b"".join([self._alone(first), *[young[p] for p in pieces]])
        for p in absent:
            if len(p) > _LONGEST:
                del young[p]
        return ids

    def _alone(self, text: str) -> bytes:
        return np.array(self._plain.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize many pieces, each behind a blank, in one go, parted by a special token that none of them contains."""
        joined = [p for p in pieces if self._mark is not None and not any(s in p for s in self._specials)]
        for at in range(0, len(joined), _TOGETHER):
            group = joined[at:at + _TOGETHER]
            ids = np.array(self._marked.encode_batch_fast([" " + f"{self._between} ".join(group)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = [*np.flatnonzero(ids == self._mark).tolist(), len(ids)]
            whole, start = ids.tobytes(), 0
            for piece, end in zip(group, ends, strict=True):
                self._young[piece] = whole[4 * start:4 * end]
                start = end + 1
        for piece in pieces:
            if piece not in self._young:
                self._young[piece] = self._alone(" " + piece)


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer, kept from task to task."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer's JSON file as text, to be sent to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()
