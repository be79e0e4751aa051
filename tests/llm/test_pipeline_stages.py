"""Each stage of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(11)
    return [" ".join(draw.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(12)]


@pytest.mark.parametrize("names", ["ab", "abc"])
def test_unknown_languages_go(spark, names):
    """Languages of unlike letters; the last texts are in letters that no labelled text has."""
    draw = random.Random(1)
    letters = {"a": "abcdef", "b": "ghijkl", "c": "mnopqr"}
    make = lambda own: " ".join("".join(draw.choices(own, k=4)) for _ in range(30))
    texts = [make(letters[names[i % len(names)]]) for i in range(120)] + ["", None, "12 34"]
    langs = [names[i % len(names)] for i in range(120)] + [None] * 3
    kept = pipeline.known_language(spark, documents(spark, texts, langs), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_one_of_each_group_stays(spark, prose):
    near = prose[0].rsplit(" ", 1)[0] + " other"
    kept = pipeline.distinct_documents(spark, documents(spark, prose + [prose[1], near, None, ""]), "")
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {0, 13}) == 1 and len(ids & {1, 12}) == 1 and set(range(2, 12)) | {14, 15} <= ids


def test_cut_passages_leave_lines_as_they_were(spark, prose):
    passage = " ".join(prose[0].split()[10:50])
    texts = [prose[0], f"def f():\n    return 1\n\n{passage}\n\tlast  line\n", passage, None]
    kept = {r.doc_id: r for r in pipeline.distinct_passages(spark, documents(spark, texts), "").collect()}
    assert {i: r.text for i, r in kept.items()} == {0: prose[0], 1: "def f():\n    return 1\n\nlast  line\n", 3: None}
    assert kept[1].n_chars == len(kept[1].text)


def test_benchmark_passages_go(spark, prose, tmp_path):
    spark.createDataFrame([(1, " ".join(prose[3].split()[5:30]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = pipeline.outside_benchmark(spark, documents(spark, prose + [None]), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, *range(4, 13)]


def test_sources_are_mixed_from_all_documents(spark, prose):
    docs = documents(spark, prose * 50).withColumn("source", F.when(F.col("doc_id") % 10 > 0, "big"))
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copy"]
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"big", None}
    assert mixed.join(docs, docs.columns[:2], "left_anti").isEmpty()
