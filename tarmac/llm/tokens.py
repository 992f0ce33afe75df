"""Byte-pair token ids of whole texts.

No pre-token goes on from a visible character into white space, or from a letter into a full stop, a
comma and the like. A text can be cut there and the pieces encoded on their own. Words repeat, so a
worker encodes each distinct piece once, with the tokenizer itself, and looks the rest up; the ids
equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from tarmac.llm.worker_memory import hold

#: Unicode's White_Space, which the tokenizer's split pattern uses (Python's ``\s`` has four more).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Plain words first, as they are most of a text and this alternative is the fastest.
_PIECES = re.compile(rf"[ \n]?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[.,!?;: \n])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: What a text must not hold to be split at single spaces and line ends alone.
_UNUSUAL = ["  ", "\n\n", " \n", "\n ", *"\t\r\x0b\x0c\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
#: Distinct pieces a worker remembers unless told otherwise (about 200 bytes each).
MEMORY = 800_000


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file, in ``folder`` or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str | None) -> list[str]:
    """The text cut where no pre-token goes across; the pieces add up to it."""
    if not text:
        return []
    # Unless the text holds it, a control character can mark where a piece begins.
    if text[0] in " \n" or text[-1] in " \n" or "\x01" in text or any(mark in text for mark in _UNUSUAL):
        return _PIECES.findall(text)
    return text.replace(" ", "\x01 ").replace("\n", "\x01\n").split("\x01")


class Encoder:
    """Token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, memory: int = MEMORY):
        self._known: dict[str, bytes] = {}
        self._memory = memory
        hold(self, self._known.clear)  # before anything is loaded
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # The vocabulary writes each byte as one character.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._bytes[number] = len(token)

    def _encode_new(self, new: list[str]) -> dict[str, bytes]:
        """Encodes pieces that begin with white space in one go and cuts the ids at their ends; the
        others one by one."""
        joined = [p for p in new if p[0] in " \n" and not p[-1].isspace()]
        codes: dict[str, bytes] = {}
        for k in range(0, len(joined), 500):
            part = joined[k:k + 500]
            ids = np.array(self._tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(p.encode()) for p in part])
            cuts = (4 * (np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1)).tolist()
            data, first = ids.tobytes(), 0
            for piece, last in zip(part, cuts):
                codes[piece] = data[first:last]
                first = last
        alone = [p for p in new if p not in codes]
        for piece, code in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            codes[piece] = np.array(code.ids, "<u4").tobytes()
        return codes

    def encode(self, texts: list[str | None]) -> list[bytes]:
        hold(self, self._known.clear)
        split, known = [pieces(text) for text in texts], self._known
        new = self._encode_new(list(set(chain.from_iterable(split)).difference(known)))
        if len(known) + len(new) <= self._memory:
            known.update(new)
            return [b"".join(map(known.__getitem__, some)) for some in split]
        # Frequent pieces are known by now; rare ones are encoded again when they return.
        return [b"".join([known[p] if p in known else new[p] for p in some]) for some in split]


@lru_cache(maxsize=2)
def encoder(path: str, memory: int = MEMORY) -> Encoder:
    """One encoder for each worker process and file."""
    return Encoder(path, memory)
