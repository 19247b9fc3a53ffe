"""Fast, exact token ids of whole texts with a tokenizer file.

Tokenizers that split at white space give a word the same ids wherever it stands, so
each worker encodes a distinct word once. Texts are cut into words, and their ids put
together, whole runs of texts at a time; only the distinct words of a run are looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from folioscope.llm.text_hash import text_slices

#: New words after which a worker forgets those that have not come again since as many before (about 200 bytes each).
REMEMBERED = 250_000
#: Longer ones, like whole texts without spaces, seldom come again and are encoded each time.
LONGEST = 40
#: Bytes of text whose words are looked up together.
RUN_BYTES = 1 << 20
#: New words handed to the tokenizer at once.
TOGETHER = 1000


def _bytes_in(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


_GAP = _bytes_in(b" \n")
_LETTER = _bytes_in(bytes([*range(65, 91), *range(97, 123)]))
_MARK = _bytes_in(b"!\"#$%&'()*,.:;?-")
_VISIBLE = _bytes_in(bytes(range(0x21, 0x7F)))
#: Letters, digits and first bytes of characters of which none is white space. No special token begins so.
_OPENING = _LETTER | _bytes_in(b"0123456789" + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of some UTF-8 texts begin, each with the space or line end before it.

    A word ends before a space or line end that follows a visible character or precedes
    a letter or digit, so that runs of white space stay whole, and between an ASCII
    letter and a mark.
    """
    follows = np.append(_OPENING[data], False)
    follows[offsets] = False  # nothing follows the end of a text
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = _GAP[data[1:]] & (_VISIBLE[data[:-1]] | follows[2:]) | _LETTER[data[:-1]] & _MARK[data[1:]]
    starts[offsets] = True
    return np.flatnonzero(starts)


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    ``keeps_space``: white space is part of the tokens (byte-level tokenizers);
    otherwise it only separates words.
    """

    def __init__(self, path: str, keeps_space: bool):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._keeps_space = keeps_space
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        # A special token parts the words on both sides of it, whatever they are.
        self._parting, token = next(iter(self._tokenizer.get_added_tokens_decoder().items()))
        self._between = token.content

    def _ids(self, text: str) -> np.ndarray:
        # The fast call leaves out the tokens' places in the text.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _new(self, words: list[str]) -> list[bytes]:
        """Ids of words, encoded in one call unless one of them holds the parting token."""
        ids = self._ids(self._between.join(words))
        cuts = np.flatnonzero(ids == self._parting)
        if len(cuts) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(data)])]

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        if not self._keeps_space:
            words = [word.lstrip(" \n") for word in words]
        found = list(map(self._known.get, words))
        new = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if (ids := self._older.get(words[i])) is None:
                new.append(i)
            else:
                found[i] = self._known[words[i]] = ids
        for some in (new[i : i + TOGETHER] for i in range(0, len(new), TOGETHER)):
            for i, ids in zip(some, self._new([words[i] for i in some])):
                found[i] = ids
                if len(words[i]) <= LONGEST:
                    self._known[words[i]] = ids
        return found

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text in turn; a null counts as an empty text."""
        for _, data, offsets in text_slices(texts, RUN_BYTES):
            starts = word_starts(data, offsets)
            words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
            ids = pa.array(self._look_up(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
            joined = (ids.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, offsets)].tolist()
            yield from (joined[a:b] for a, b in zip(ends, ends[1:]))

    def encode(self, text: str | None) -> bytes:
        """Ids of one text."""
        return next(self.encode_all(pa.array([text], pa.string())))


@lru_cache(maxsize=2)
def word_encoder(path: str, keeps_space: bool) -> WordEncoder:
    """One encoder per worker process, so that remembered words last over batches."""
    return WordEncoder(path, keeps_space)
