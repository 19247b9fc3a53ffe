"""Operators on documents against brute force, on small rows made up for the tests."""

import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from folioscope.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    repeated_passages,
    secrets,
    sharding,
    text_hash,
    token_files,
)
from folioscope.llm.graph import components
from folioscope.llm.text_hash import shingle_sets
from folioscope.llm.tokens import WordEncoder, tokenizer_path
from folioscope.sources.tables import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string"
WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing to an old grey cat by the sea".split()
ODD_TEXTS = [None, "", "  ", "one", "ONE", "a\t b", "a  b \n\n c  ", "é 日本語 \x1c x", " x" * 5000, "<|endoftext|> it's 'll 12"]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200).split()
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (10, 90, 150)]
    texts = [" ".join(base), *near, " ".join(base).upper(), prose(2, 30), *ODD_TEXTS, prose(1, 60) + " tail", " ".join(base)]
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row is repeated


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_sets_have_the_sizes_of_word_sets():
    texts = [*ODD_TEXTS, prose(3, 50), "a b c d e a b c d e a"]
    assert [len(s) for s in shingle_sets(pa.array(texts))] == [len(shingles(t)) for t in texts]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_remembered_words_give_the_ids_of_whole_texts(name, keeps_space):
    encoder, whole = WordEncoder(tokenizer_path(name), keeps_space), Tokenizer.from_file(tokenizer_path(name))
    for text in [t or "" for t in ODD_TEXTS] + ["a \n b\r\n  c", "a\x85  \n b", "ΣΑΣ İ"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_texts_encoded_together_keep_their_own_ids(name, keeps_space):
    encoder, whole = WordEncoder(tokenizer_path(name), keeps_space), Tokenizer.from_file(tokenizer_path(name))
    texts = [*ODD_TEXTS, "x  ", "y", None, "  ", ".", "\n\n", "it's, 'so' é\u0301, a\u0301. b!!? c\u3000 \u2003 d \x1c e", "a<|endoftext|>b c", "d\n\n<|endoftext|>e", "f\n    g \xa0 h", ""]
    ids = [np.frombuffer(found, "<u4").tolist() for found in encoder.encode_all(pa.array(texts))]
    assert ids == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"), True)
    list(encoder.encode_all(pa.array(["a word, a word.", "a word; a word!"])))
    assert set(encoder._known) == {"a", " word", " a", ",", ".", ";", "!"}


def test_long_words_are_not_remembered():
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"), False)
    text = "short " + "長" * 3000
    assert encoder.encode(text) == encoder.encode(text)
    assert set(encoder._known) == {"short"}


def test_remembered_words_take_little_memory():
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"), False)
    asked = []
    # Made-up ids stand for the tokenizer's, which would take long for so many words.
    encoder._new = lambda words: asked.extend(words) or [word.encode() for word in words]
    tracemalloc.start()
    try:
        for first in range(0, 1_000_000, 50_000):
            text = " ".join(["often", *map(str, range(first, first + 50_000))])
            assert encoder.encode(text) == text.replace(" ", "").encode()
        assert tracemalloc.get_traced_memory()[0] < 100e6
    finally:
        tracemalloc.stop()
    assert asked.count("often") == 1


def test_token_files_round_trip(spark, docs, empty):
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"))
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows, start = token_files.read_token_files(spark, path).orderBy("start").collect(), 0
    given = sorted(docs.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [r.doc_id for r in given]
    for row, doc in zip(rows, given):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == whole.encode(doc.text or "", add_special_tokens=False).ids + [2] and row.start == start
        start += len(ids)
    few = token_files.read_token_files(spark, path, [3, 7]).collect()
    assert sorted(r.doc_id for r in few) == [3, 7]
    token_files.write_token_files(empty, path + "-empty", tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


def test_packing_keeps_every_piece_within_capacity(docs, empty):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), length=64).toPandas()
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert rows.sequence_id.nunique() <= rows.length.sum() / 64 + 1
    assert rows[(rows.doc_id == 6)].ids_crc32.tolist() == [zlib.crc32(b"\0\0\0\0")]
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(5).integers(1, 40, 500)
    sequence, _ = packing.best_fit(lengths, 64, 3, 1500, (1, 0.5, 0.5))
    assert np.bincount(sequence, lengths).max() <= 64 and np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths**2).max() <= 1500 + 39**2


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = {r.doc_id: r.text for r in docs.collect()}
    root = {i: i for i in rows}
    for a in rows:
        for b in rows:
            x, y = shingles(rows[a]), shingles(rows[b])
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(shingles(t)), root[i]) for i, t in rows.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_loose_copies_are_linked_only_where_similar(spark):
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(60):
        own = list(base)
        for k in range(0, 300, 33 if i % 3 else 60):
            own[(k + i) % 300] = f"x{i}-{k}"
        texts.append(" ".join(own))
    sets = [shingles(t) for t in texts]
    root = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == root


def test_pairs_at_the_threshold_share_a_band(spark):
    for percent in (30, 50, 80, 85, 95):
        bands, rows = near_duplicates.band_plan(percent / 100, 1e-6)
        assert (1 - (percent / 100) ** rows) ** bands <= 1e-6
    texts = []
    for i in range(40):  # 64 of 128 shingles are shared
        words = [f"w{i}-{k}" for k in range(132)]
        texts += [" ".join(words[:100]), " ".join([*words[:68], *words[100:]])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [i - i % 2 for i in range(80)]


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61), (61, 62), (62, 60), (99, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60, 62: 60, 99: 60}


def test_repeated_passages_match_brute_force(docs, empty):
    seen, expected = {}, {}
    for doc_id, text in sorted({(r.doc_id, r.text or "") for r in docs.collect()}):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = b"\1" * 50
        expected[doc_id] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    found = repeated_passages.without_repeats(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert repeated_passages.without_repeats(empty).count() == 0


def test_secrets_match_plain_search(spark, empty):
    # Credentials made up for the test.
    texts = [*ODD_TEXTS, 'password=hunter22 é token : "abcdefg"', "token=token:abcdefgh", "AKIA" + "A" * 16 + " " + "0a" * 20]
    texts += ['😀 API_KEY="' + "f" * 30, "x" * 50000 + " secret=abcdef", "password=abc password=abcdef"]
    base = [rule for rule in secrets.RULES if rule.kind in ("assign", "access", "hex")]
    found = secrets.find_secrets(spark.createDataFrame([(i % 9, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kinds string"))
    rows = found.collect()
    assert sorted(map(repr, (r.text for r in rows))) == sorted(map(repr, texts))
    for row in rows:
        expected = sorted(
            (m.start(), rank, m.end())
            for rank, rule in enumerate(base)
            for m in re.finditer(rule.pattern, row.text or "")
            if len(m[rule.group]) >= rule.least
        )
        assert [(s.start, s.rank, s.end) for s in row.spans if s.kind in ("assign", "access", "hex")] == expected
    assert secrets.find_secrets(empty).count() == 0


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("(abcd|xyz)e?") == [[frozenset({"abc", "bcd"}), frozenset({"xyz"})]]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([prose(i, 300) for i in range(50)] * 40)
    text_hash._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(map(len, shingle_sets(texts))) == 40 * sum(map(len, shingle_sets(texts[:50])))
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_benchmark_items_inside_long_documents(spark, docs, empty, monkeypatch):
    items = {1: prose(7, 40), 2: prose(8, 12), 3: prose(9, 30), 4: None, 5: "one"}
    lacking = " ".join(items[1].split()[:34])
    texts = [prose(10, 3000) + " " + items[1].upper() + " " + prose(11, 500), lacking, items[2] + " x", prose(12, 900), None, "one"]
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), table)
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in items.items()
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) == 4
    with monkeypatch.context() as small:
        small.setattr(decontamination, "BLOCK_BYTES", 200)  # several passes over the documents
        again = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), table)
        assert {(r.doc_id, r.item_id) for r in again.collect()} == expected
    assert decontamination.contained_items(empty, table).count() == 0
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def test_language_is_learned_from_text(spark, empty):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa"), (201, "12 !", "bb"), (202, "bade cab", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.filter("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:120])
    assert [found[i].lang_pred for i in (200, 201, 202)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(empty, language.fit(empty)).count() == 0


def test_growing_texts_keep_their_verdict(spark):
    # Two languages of made-up syllables, a list of made-up ticker symbols and random letters.
    rng = np.random.default_rng(12)
    syllables = {"aa": "ba ce di fo gu".split(), "bb": "vax wez yit zop".split()}
    rows = [(i, " ".join("".join(rng.choice(syllables[("aa", "bb")[i % 2]], 3)) for _ in range(40)), ("aa", "bb")[i % 2]) for i in range(200)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tickers = " ".join("".join(rng.choice(list("hjkmnqrs"), 4)) for _ in range(400))
    for text, known in ((rows[0][1] * 9, True), (rows[0][1][:150] + " " + tickers[:40] + " " + rows[2][1] * 9, True), (tickers, False)):
        assert {model.knows(text[:n]) for n in range(150, 260)} | {model.knows(text)} == {known}


def test_hilbert_neighbours_and_even_shards(spark, docs, empty):
    from pyspark.sql import functions as F

    cells = spark.range(512).select(*[(F.col("id") / 8**i).cast("int") % 8 for i in range(3)]).toDF("x", "y", "z")
    path = cells.select("*", sharding.hilbert_index([F.col(c) for c in "xyz"], 3).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))
    found = sharding.hilbert_shards(docs.withColumn("n_bytes", F.octet_length("text"))).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(found) == docs.count() and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["nunique"]).all() and (sizes["min"] == 0).all()
    assert sharding.hilbert_shards(empty.withColumn("n_bytes", F.octet_length("text"))).count() == 0


def test_shards_hold_whole_documents_in_the_order_of_their_slots(spark, docs, empty):
    path = fresh_folder(spark, "shards")
    found = sharding.write_shards(docs, path, shards=3, run_bytes=2000)
    assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    total, files = docs.count(), 0
    for shard in range(3):
        rows = []
        for folder in sorted(Path(path, f"shard={shard}").iterdir(), key=lambda p: int(p.name.removeprefix("run="))):
            (file,) = folder.glob("*.parquet")
            rows += spark.read.parquet(str(file)).collect()
            files += 1
        assert [r.slot for r in rows] == list(range(-(-(shard + 1) * total // 3) - -(-shard * total // 3)))
        assert [r.cell for r in rows] == sorted(r.cell for r in rows)
    assert files > 3
    assert sharding.write_shards(empty, path + "-empty").count() == 0


def test_documents_keep_columns_named_like_those_of_the_shards(spark):
    rows = [(i, f"text {i}", "en", "s", f"run {i}", i, -i, "a", "b", "c", "d") for i in range(9)]
    names = "doc_id long, text string, lang string, source string, Run string, shard long, cell long"
    table = spark.createDataFrame(rows, names + ", piece string, start string, place string, document string")
    found = sharding.write_shards(table, fresh_folder(spark, "shards"), shards=2)
    assert sorted(found.columns) == sorted([*table.columns, "n_bytes", "cell_", "run_", "shard_", "slot"])
    assert sorted(map(tuple, found.select(table.columns).collect())) == rows
    assert sorted((r.shard_, r.slot) for r in found.collect()) == [(0, i) for i in range(5)] + [(1, i) for i in range(4)]


def test_steps_keep_the_order_of_values(spark):
    from pyspark.sql import functions as F

    values = [None, *[f"site{i:03}" for i in range(300)], *["site150"] * 100]
    table = spark.createDataFrame([(v,) for v in values], "source string")
    found = table.select("source", sharding.ranked_step(table, "source", 16).alias("step")).collect()
    steps = [r.step for r in sorted(found, key=lambda r: r.source or "")]
    assert steps == sorted(steps) and steps[:2] == [0, 1] and steps[-1] == 15
    assert max(np.bincount([r.step for r in found if r.source != "site150"])) <= 2 * 400 / 15
