"""WARC archives and vector links, on small rows made up for the tests."""

import hashlib

import numpy as np

from folioscope.llm import similar_vectors, warc
from folioscope.sources.tables import fresh_folder


def test_archives_survive_pages_that_quote_archives(spark):
    quoted = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["x" * 200, None, warc.MAGIC + "Content-Length: 5\r\n\r\nabc", "é" * 150 + quoted * 3, "x" * 200, "é" * 150 + quoted * 3, "", warc.MAGIC, "x"]
    rows = [(i, None if i == 3 else f"http://a/{i} b", html, "clash") for i, html in enumerate(pages)]
    for parts in (1, 4):
        path = fresh_folder(spark, "warc")
        warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, first string").repartition(parts), path)
        found = {r.page_id: tuple(r)[1:] for r in warc.read_warc(spark, path).collect()}
        assert len(found) == len(pages)
        for i, html in enumerate(pages):
            data, again = (html or "").encode(), {4: 0, 5: 3}.get(i)
            assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), "response" if again is None else "revisit", again)


def test_archives_are_read_whole_over_split_files(spark):
    rows = [(i, "u", f"{i} " * (i % 90)) for i in range(400)]
    path = fresh_folder(spark, "warc")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1777")
    try:
        found = {r.page_id: r.payload_digest for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i: hashlib.sha256(html.encode()).hexdigest() for i, _, html in rows}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.3 * rng.standard_normal((30, 16)), base[:3], base[:1] * 2])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(500 + i, v, 1) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(unit))
    for _ in root:
        root = np.array([root[row].min() for row in linked])
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long"))
    rows = {r.vec_id: r for r in found.collect()}
    assert [rows[i].n_links for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    assert [rows[i].component_id for i in range(len(unit))] == root.tolist()
    assert all(rows[500 + i].n_links == 0 and rows[500 + i].kept for i in range(len(odd)))
    mixed = [[1e200, 1e200], [1e200, 1e200], [1e-300, 0.0], [2e-300, 1e-310], [1.0, 1.0, 1.0]] + [[1.0] * 16] * 9 + [[1.0, 1.0, 1.01]]
    found = similar_vectors.similar_vectors(spark.createDataFrame(list(enumerate(mixed)), "vec_id long, embedding array<double>"))
    assert [r.n_links for r in found.orderBy("vec_id").collect()] == [1, 1, 1, 1, 1] + [8] * 9 + [1]
    assert similar_vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vector_links_are_found_in_steps_that_move_few_copies(spark, monkeypatch):
    steps, stored = [], similar_vectors.stored
    monkeypatch.setattr(similar_vectors, "stored", lambda df, name: steps.append(name) or stored(df, name))
    monkeypatch.setattr(similar_vectors, "COPIES_AT_ONCE", 0)
    monkeypatch.setattr(similar_vectors, "TABLES_AT_ONCE", 8)
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 8)  # large buckets too
    vectors = np.random.default_rng(5).standard_normal((40, 3))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = similar_vectors.similar_vectors(rows).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert steps.count("links") > 1
