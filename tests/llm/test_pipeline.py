"""The corpus pipeline on small rows made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    clean, copied, leaked = " ".join(words[:80]), " ".join(words[80:180]), " ".join(words[200:230])
    texts = [clean, copied, copied + " end", "12 34", None, "see " + leaked + " there", "my password=abcdefgh " + " ".join(words[240:])]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept.append(sorted(row.doc_id for row in docs.collect()))
    assert kept == [[0, 1, 2, 5, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1, 6]]
    text = {row.doc_id: row.text for row in docs.collect()}
    assert text[0] == clean and text[6].startswith("my [assign] word")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted({row.doc_id for row in packed.collect()}) == [0, 1, 6]


def test_texts_stay_in_place_while_leaked_ones_are_dropped(spark, tmp_path):
    leaked = "a benchmark question of seven words here"
    rows = [(1, leaked), (1, "another text of the same document"), (2, "a clean text"), (None, leaked), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(kept.collect(), key=str) == sorted([(2, "a clean text"), (None, leaked), (3, None)], key=str)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_redaction_leaves_other_columns_alone(spark):
    # A credential made up for the test.
    docs = spark.createDataFrame([(1, "password=abcdefgh", "mine", "too")], "doc_id long, text string, spans string, kinds string")
    assert [tuple(r) for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()] == [(1, "[assign]", "mine", "too")]


def test_only_documents_in_a_known_language_stay(spark):
    # Two languages and random letters, made up for the test.
    chance = random.Random(4)
    syllables = {"en": "the and ing ter shon wh of re th er".split(), "de": "der sch ung ein ich zu ver keit st au".split()}
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        words = ["".join(chance.choices(syllables[lang], k=chance.randint(1, 3))) for _ in range(60)]
        rows.append((i, " ".join(words), lang))
    noise = [" ".join("".join(chance.choices("bcfjklmpqvxyz", k=6)) for _ in range(40)) for _ in range(2)]
    rows += [(200, noise[0], "en"), (201, noise[1], None), (202, "Все люди рождаются свободными и равными", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == list(range(120))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == len(rows)
