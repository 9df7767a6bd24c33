"""Words, shingles and 64-bit hashes of texts, computed on Arrow batches.

Texts are handled as UTF-8 bytes.  ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at the six ASCII white-space bytes only, so a word is
a run of ``[^\\x20\\x09-\\x0D]`` with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

U = np.uint64
WORDS_REMEMBERED = 400_000


class WordHashes(dict):
    """Maps a word to its 64-bit hash; forgets all words when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of the words of a text, in order."""
        found = text.lower().split()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words.  A text with fewer
    words, but not none, has its whole word sequence as its one shingle."""
    n = len(words)
    if n == 0:
        return words
    k = min(size, n)
    h = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        h = mix(h + words[i:n - k + 1 + i])
    return np.unique(h)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def slices(texts: list[bytes], most_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cuts a list of texts into runs [i, j) of about ``most_bytes``, one text at least."""
    i, total = 0, 0
    for j, text in enumerate(texts):
        if total and total + len(text) > most_bytes:
            yield i, j
            i, total = j, 0
        total += len(text)
    if i < len(texts):
        yield i, len(texts)
