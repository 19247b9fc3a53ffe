"""SentencePiece ids of whole texts, merged in rounds over flat arrays, and back to text.

The symbols of many words lie in one array. In each round every word finds its best
pair and merges all its occurrences, from the left; the array is then closed up and
words without a pair leave it. If a merge makes a pair possible that ranks no worse, the word
takes that one before it goes on to the right, as merging one pair at a time would.

A word starts at white space. No piece reaches over such a place, so a word has the same ids
wherever it stands, and short ones are remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Kinds of pieces and of models in a model file.
NORMAL, BYTE, BYTE_PAIRS = 1, 6, 2
#: Longest word that is remembered, and all remembered words together, in characters.
WORD_CHARS, REMEMBERED_CHARS = 40, 3_000_000
#: Text that is cut into words and merged together, in characters.
ROUND_CHARS = 400_000
_CODES = 0x110000
_NONE = np.iinfo(np.int64).max

codecs.register_error("each-byte", lambda error: ("\ufffd", error.start + 1))


class PieceCoder:
    """Ids and texts under one model file: byte pairs with byte fallback, text unchanged but for a leading space."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        unchanged = rules.add_dummy_prefix and rules.escape_whitespaces and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces)
        scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if not unchanged or not trainer.byte_fallback or trainer.model_type != BYTE_PAIRS:
            raise ValueError(f"{path} is no byte-pair model with byte fallback and unchanged text")
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError(f"{path} has pieces that reach over the start of a word")
        self.begin, self.end, self._unknown = trainer.bos_id, trainer.eos_id, trainer.unk_id
        self._byte_ids = np.array([i for i, p in enumerate(model.pieces) if p.type == BYTE], np.uint32)
        self._surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        self._surfaces[self._unknown] = trainer.unk_surface.encode()
        for byte, i in enumerate(self._byte_ids.tolist()):
            self._surfaces[i] = bytes([byte])
        self._index({p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}, scores)
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def _index(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        """A symbol is a piece, by its id, or a character that is no piece, by its code after all ids."""
        self._first_code = len(self._surfaces)
        self._symbols = self._first_code + _CODES
        self._of_code = np.arange(self._first_code, self._symbols)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._of_code[ord(piece)] = i
        place = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs, neighbours = {}, set()
        for piece, i in ids.items():
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                sides = [ids.get(part, self._of_code[ord(part)] if len(part) == 1 else None) for part in (piece[:cut], piece[cut:])]
                if None not in sides:
                    pairs[int(sides[0]) * self._symbols + int(sides[1])] = (place[scores[piece]], i)
        table = np.array([(key, *value) for key, value in sorted(pairs.items())], np.int64).reshape(-1, 3)
        self._keys, self._ranks, self._merged = (np.append(column, _NONE) for column in table.T)
        self._bridges = np.array(sorted(ord(a) * _CODES + ord(b) for a, b in neighbours) + [_NONE])
        # Long runs of spaces fall into their longest piece if every shorter one ranks alike and below all others.
        spaces = [piece for piece in ids if len(piece) > 1 and not piece.strip(SPACE)]
        longest = max(map(len, spaces), default=1)
        alike = {place[scores[piece]] for piece in spaces} == {len(place) - 1} and len(spaces) == longest - 1
        joined = any(piece.startswith(SPACE * 2) and piece.strip(SPACE) for piece in ids)
        run = f"{SPACE}{{{longest}}}(?={SPACE})|" if alike and not joined else ""
        self._words = re.compile(f"{run}{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, ``_NONE`` where it forms no piece, and that piece."""
        key = left * self._symbols + right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE), self._merged[at]

    def _in_turn(self, symbols: np.ndarray, word: np.ndarray, hit: np.ndarray, made: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which merges come before any pair that the merges to their left make possible."""
        padded, owner = np.append(symbols, [0, 0]), np.append(word, [-1, -1])
        before = np.where(hit > 0, padded[hit - 1], 0)
        close = np.flatnonzero(hit[1:] == hit[:-1] + 2) + 1
        before[close] = made[close - 1]
        left = np.where((hit > 0) & (owner[hit - 1] == word[hit]), self._pairs(before, made)[0], _NONE)
        right = np.where(owner[hit + 2] == word[hit], self._pairs(made, padded[hit + 2])[0], _NONE)
        stops = np.cumsum(np.minimum(left, right) <= least)
        earlier = np.concatenate([[0], stops[:-1]])
        first = np.concatenate([[True], word[hit][1:] != word[hit][:-1]])
        return earlier == earlier[np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words, which are numbered in order, until no pair is left."""
        done = [(symbols[:0], word[:0])]
        rank = np.append(np.where(word[1:] == word[:-1], self._pairs(symbols[:-1], symbols[1:])[0], _NONE), _NONE)[: len(word)]
        while len(symbols):
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(word))))
            going = least < _NONE
            if not going.all():
                done.append((symbols[~going], word[~going]))
                symbols, word, rank, least = symbols[going], word[going], rank[going], least[going]
                continue
            hit = np.flatnonzero(rank == least)
            fresh = np.concatenate([[True], hit[1:] != hit[:-1] + 1])
            hit = hit[(hit - hit[np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))]) % 2 == 0]
            made = self._pairs(symbols[hit], symbols[hit + 1])[1]
            repeated = np.flatnonzero(np.bincount(word[hit])[word[hit]] > 1)
            if len(repeated):
                turn = np.ones(len(hit), bool)
                turn[repeated] = self._in_turn(symbols, word, hit[repeated], made[repeated], least[hit[repeated]])
                hit, made = hit[turn], made[turn]
            symbols[hit] = made
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            at = hit - np.arange(len(hit))
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = _NONE
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._pairs(symbols[near], symbols[near + 1])[0]
        symbols, word = (np.concatenate(side) for side in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(word) for word in words])
        apart = np.ones(len(codes), bool)  # characters that no piece holds next to each other are words of their own
        key = codes[:-1] * _CODES + codes[1:]
        apart[1:] = self._bridges[np.searchsorted(self._bridges, key)] != key
        apart[ends[:-1]] = True
        part = np.cumsum(apart) - 1
        symbols, part = self.merge(self._of_code[codes], part)
        word_of_part = np.searchsorted(ends, np.flatnonzero(apart), "right")
        word = word_of_part[part]
        bare = np.flatnonzero(symbols >= self._first_code)
        if len(bare):
            letters = [chr(c).encode("utf-8", "surrogatepass") for c in (symbols[bare] - self._first_code).tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[bare] = [len(letter) for letter in letters]
            at = np.repeat(np.isin(np.arange(len(symbols)), bare), sizes)
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[at] = self._byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
        data = symbols.astype("<u4").tobytes()
        edges = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        return [data[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and end ids; a null counts as an empty text."""
        cut = [self._words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self._known_chars > REMEMBERED_CHARS:
            self._known.clear()
            self._known_chars = 0
        known = self._known
        fresh = list(set().union(*cut).difference(known))
        if fresh:
            known.update(zip(fresh, self._encode_words(fresh)))
        first, last = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        ids = [b"".join([first, *map(known.__getitem__, words), last]) for words in cut]
        for word in fresh:
            if len(word) > WORD_CHARS:
                del known[word]
            else:
                self._known_chars += len(word)
        return ids

    def decode(self, ids: bytes) -> str:
        """Text of the ids of one document; begin and end ids leave no trace and a byte that forms no character gives U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self._surfaces.__getitem__, numbers)).decode("utf-8", "each-byte")
        first = next((i for i in numbers if i not in (self.begin, self.end)), self._unknown)
        spaced = first != self._unknown and self._surfaces[first].startswith(b" ")
        return text[1:] if spaced else text


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """One coder per worker process, so that remembered words last over batches."""
    return PieceCoder(path)


def _runs(texts: pa.Array) -> Iterator[list[str | None]]:
    """Runs of whole texts of about ``ROUND_CHARS``; a longer text forms a run of its own."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1] or "")
        if size > ROUND_CHARS:
            yield run
            run, size = [], 0
    yield run


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` of every row: whole texts under the model file ``path``, as little-endian unsigned 32-bit integers.

    Begin and end ids are included. A null text counts as an empty one. Repeated rows give
    a row each, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(path)
        for batch in batches:
            at = 0
            for texts in _runs(batch.column(1)):
                ids = pa.array(coder.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), ids], ["doc_id", "ids"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` of every row of ``doc_id, ids``; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(path)
        for batch in batches:
            texts = pa.array([coder.decode(ids.as_py() or b"") for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
