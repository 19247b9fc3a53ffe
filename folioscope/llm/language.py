"""Language identification by sparse logistic regression on character n-grams.

Letters are folded to lower case and everything else to a space; runs of one to
three characters are hashed into a fixed number of features and weighted by TF-IDF. A
multinomial model is trained online with the follow-the-regularised-leader rule
and an elastic net, and its scores are calibrated with a temperature.

The model always prefers one of its languages, even for random letters, and often
with a probability near one. Whether a text is in any of them is therefore judged
by the share of its letter runs that other texts of the language hold too. That share hardly
depends on the length of a text, so one limit, set on held-out texts, serves all.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tables import drawn

FEATURES = 1 << 15
UNDETERMINED = "und"
#: A text is in a known language if it is half as familiar as all but this share of the held-out labelled texts are.
LEAST_FAMILIAR = 0.01


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x30000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(unicodedata.normalize("NFC", letter.lower())[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashed runs of one and two characters, and those of three; None for a text without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _folded()[np.minimum(codes, 0x10FFFF)]
    if not (letters != 32).any():
        return None
    letters = np.concatenate([[32], letters, [32]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
    pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] + letters[2:] * np.uint32(0xC2B2AE3D)
    grams = np.concatenate([letters * np.uint32(0x27D4EB2F), pairs, triples])
    grams ^= grams >> np.uint32(15)
    grams = (grams * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
    return grams[: -len(triples)], grams[-len(triples) :]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Number of times each hashed n-gram occurs; None for a text without letters."""
    grams = ngrams(text)
    return None if grams is None else np.bincount(np.concatenate(grams), minlength=FEATURES)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features present and their TF-IDF values, of length one."""
    there = np.flatnonzero(counts)
    values = (1 + np.log(counts[there])) * idf[there]
    return there, values / np.sqrt(values @ values)


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    temperature: float = 1.0
    least_familiar: float = 0.0

    def judge(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and zero for a text without letters."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0
        there, values = _weighted(counts, self.idf)
        odds = _softmax(values @ self.weights[there] / self.temperature)
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best])

    def knows(self, text: str | None) -> bool:
        """Whether the text is in the language that it is judged to be in."""
        language, _ = self.judge(text)
        if language == UNDETERMINED:
            return False
        return float(self.familiar[ngrams(text)[1], self.languages.index(language)].mean()) >= self.least_familiar


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 3,
    rate: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights (features by classes) of a multinomial model. l1 sets weak weights to zero; l2 shrinks the others."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            there, values, label = examples[i]
            seen, own = n[there], weights(z[there], n[there])
            error = _softmax(values @ own)
            error[label] -= 1
            gradient = np.outer(values, error)
            z[there] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / rate * own
            n[there] = seen + gradient**2
    return weights(z, n)


def familiar_features(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Which features (by classes) three documents of a language hold; fewer do if it has under 40."""
    held_by, sizes = np.zeros((FEATURES, classes), np.int64), np.zeros(classes, np.int64)
    for there, _, label in examples:
        held_by[there, label] += 1
        sizes[label] += 1
    return held_by > np.minimum(2, sizes // 20)


def calibrated_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely."""
    choices = np.geomspace(0.05, 5, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts of the whole table each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if (counts := ngram_counts(text.as_py())) is not None:
                    total += counts > 0
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["feature", "n"])

    frequencies = np.zeros(FEATURES)
    for row in docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        frequencies[row.feature] = row.n
    return frequencies


def fit(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn from the documents whose ``lang`` is set.

    Document frequencies come from all of them, the weights from about
    ``per_language`` documents of each language, a fifth of which only serve to
    calibrate and to set the limit for texts in no known language. Without any labelled text the model finds no language.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    frequencies = document_frequencies(labelled)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1
    examples, triples = [], []
    for label, language in enumerate(languages):
        for row in drawn(labelled.filter(F.col("lang") == language), per_language, sizes[language]).toLocalIterator():
            if (counts := ngram_counts(row.text)) is not None:
                if len(examples) % 5 == 0:
                    triples.append(ngrams(row.text)[1].astype(np.uint16))
                examples.append((*_weighted(counts, idf), label))
    if not examples:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros((FEATURES, 0), bool))
    held = examples[::5] if len(examples) >= 50 else examples
    learned = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
    model = LanguageModel(languages, idf, train_ftrl(learned, len(languages)), familiar_features(learned, len(languages)))
    scores = np.array([values @ model.weights[there] for there, values, _ in held])
    model.temperature = calibrated_temperature(scores, np.array([label for *_, label in held]))
    familiar = [model.familiar[own, examples[5 * i][2]].mean() for i, own in enumerate(triples)]
    model.least_familiar = float(np.quantile(familiar, LEAST_FAMILIAR)) / 2
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.judge(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text is in one of the model's languages.

    A model without languages can't tell, so all documents stay.
    """
    if not model.languages:
        return docs
    at = docs.columns.index("text")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.knows(text.as_py()) for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
