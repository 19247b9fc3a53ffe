"""Piece ids, hard negatives and the source audit against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from folioscope.llm import hard_negatives, pieces, source_audit
from folioscope.llm.tokens import tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "  ", "▁", "▁▁a", "<s></s> <unk> <0x41>", "a\0b", "😀日本語 テキスト", "é\x1c x\n\n\t  y"]
LONG_TEXTS = [" " * 5000, " x" * 5000, " " * 37 + "the" + " " * 33, "abab" * 50 + "aaaa" * 33, "thethethe" * 9, "0a" * 20000]


def test_pieces_equal_the_library():
    coder, library = pieces.PieceCoder(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    chance = random.Random(3)
    texts = ODD_TEXTS + LONG_TEXTS + ["".join(chance.choices("the and  éß▁中01.", k=chance.randint(1, 90))) for _ in range(3000)]
    for text, data in zip(texts, coder.encode(texts)):
        ids = np.frombuffer(data, "<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True), repr(text)[:80]
        assert coder.decode(data) == library.decode(ids), repr(text)[:80]
    for ids in ([1, 2], [], [3 + 0xE3, 3 + 0x81, 263], [3 + 0xC3, 3 + 0xA9], [0, 263], [29871, 263]):
        assert coder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_documents_keep_their_text_over_pieces(spark):
    rows = [(i % 12, text, "clash") for i, text in enumerate(ODD_TEXTS + LONG_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.decode_documents(pieces.encode_documents(docs, MODEL), MODEL).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted((i, (text or "").replace("▁", " ")) for i, text, _ in rows)
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0


def best_rows(rows):
    rows = [(i, label, v) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in rows)
    points = np.array([[math.floor(256 * x) for x in v] + [0] * (width - len(v)) for *_, v in rows])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for k in np.flatnonzero(ids % 50 == 0):
        scores = points @ points[k]
        order = np.lexsort((ids, -scores))
        order = order[order != k]
        others = order[labels[order] != labels[k]]
        for p in order[labels[order] == labels[k]][:5]:
            within = others[(50 * scores[p] <= 100 * scores[others]) & (100 * scores[others] <= 95 * scores[p])]
            yield from ((ids[k], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(within[:3], 1))


@pytest.mark.parametrize("first_rows", [1, 8192])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, first_rows):
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 8)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 7)) / 3
    points = base[rng.integers(0, 40, 600)] + 0.05 * rng.standard_normal((600, 7))
    points[::9] = points[0]  # equal vectors: ties go by id
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(points)]
    odd = [None, [], [0.0] * 7, [float("nan")] * 7, [float("inf")] * 7, [None, *[1.0] * 6], [0.5, 0.5], [-9.0] * 7]
    rows += [(1000 + 50 * i, 1, v) for i, v in enumerate(odd)] + [(5000, None, [0.1] * 7), (None, 1, [0.1] * 7)]
    table = spark.createDataFrame([(*row, 0) for row in [*rows, rows[5]]], "vec_id long, label int, embedding array<double>, score int")
    found = hard_negatives.hard_negatives(table).collect()
    assert sorted(map(tuple, found)) == sorted(best_rows(rows)) and len(found) > 50
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0


def divergence(rows, least, top):
    """Every source's rows, term by term."""
    found = set()
    for lang in {row[0] or "" for row in rows}:
        counts, docs = {}, Counter()
        for _, source, text in (row for row in rows if (row[0] or "") == lang):
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            counts.setdefault(source or "", Counter()).update(terms)
            docs.update(set(terms))
        kept = [term for term in docs if docs[term] >= least]

        def shares(count):
            words = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 1) // (words + len(kept)) for term in kept}

        usual, own = shares(sum(counts.values(), Counter())), {source: shares(count) for source, count in counts.items()}
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if counts[source][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("tile", [2, 64])
def test_source_divergence_matches_terms_one_by_one(spark, monkeypatch, tile):
    monkeypatch.setattr(source_audit, "TILE_SOURCES", tile)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 128)
    chance = random.Random(8)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uv'[i // 100]}" for i in range(200)] + ["É", "é", "日本", "A", "a"]
    rows = [(chance.choice(["en", "de", None]), f"s{chance.randint(0, 5)}", " ".join(chance.choices(words, k=int(200 * chance.random() ** 3)))) for _ in range(150)]
    rows += [("en", None, "12 _ !"), ("xx", "s1", "only here"), ("xx", "s2", None), ("en", "s1", "waku " * 900), rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, n long")
    found = source_audit.source_divergence(docs, top_terms=20)
    assert {tuple(row) for row in found.collect()} == divergence(rows, 3, 20)
    assert source_audit.source_divergence(docs.limit(0)).count() == 0
