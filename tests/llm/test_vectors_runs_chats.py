"""Hard negatives, periodic runs and chat texts against plain Python, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import chat_format, hard_negatives, periodic_runs


def runs_of(words, least_words, least_periods):
    """All runs, found by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if end > start and length >= max(least_words, least_periods * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (7, 3), (10, 4)])
def test_periodic_runs(spark, least_words, least_periods):
    """Made-up texts over few words, with repeated units of many lengths."""
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "x y " * 9000, "é è " * 40]
    for _ in range(80):
        parts = []
        for _ in range(draw.randint(1, 4)):
            unit = draw.choices("abc", k=draw.randint(1, 40))
            parts += draw.choices("abcdefgh", k=draw.randint(0, 30)) + unit * draw.randint(1, 6) + unit[: draw.randint(0, len(unit))]
        texts.append("\t ".join(parts))
    rows = [(i, t, 1.5, i) for i, t in enumerate(texts + texts[:9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` double, Runs long")
    got = periodic_runs.find_periodic_runs(docs, least_words, least_periods)
    assert got.columns == ["doc_id", "text", "a.b", "n_words", "runs", "collapsed_text"]
    for r in got.collect():
        words = (r.text or "").encode().split()
        runs = runs_of(words, least_words, least_periods) if len(words) < 9000 else [(0, len(words), 2)]
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in again).decode()
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) == (len(words), runs, kept)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_digits_and_subset_sums_give_inner_products():
    draw = np.random.default_rng(2)
    for size in (1, 2, 300, 1 << 26):
        a, b = (draw.integers(-size, size, (n, 16)) for n in (40, 7))
        assert (hard_negatives.inner_products(hard_negatives.digit_bytes(a), hard_negatives.subset_sums(b)) == a @ b.T).all()


def negatives_of(rows, anchors, positives, negatives):
    """The same by sorting all rows for each anchor."""
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows}
    out = []
    for a in anchors & whole.keys():
        vector, label = whole[a]
        score = {i: sum(x * y for x, y in zip(v, vector)) for i, (v, _) in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][1] == label][:positives]:
            near = [i for i in order if whole[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:negatives], 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    """Made-up vectors with ties, copies and rows that take no part, in cells of a few rows."""
    draw = random.Random(9)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CELL_VECTORS", 60)
    rows = [(i, [draw.choice([-0.5, -0.1, 0.0, 0.3, 0.7]) for _ in range(5)], draw.choice("xyz")) for i in range(200)]
    rows += [(i, [0.7] * 5, "x" if i % 3 else "y") for i in range(200, 260)] + [(300, [0.7], "z"), (301, [], "z")]
    odd = [(400, None, "x"), (405, [0.7] * 5, None), (410, [0.7, None], "x"), (415, [0.7, float("nan")], "x"),
           (420, [float("inf")], "x"), (None, [0.7] * 5, "x"), (425, [1e30], "x")]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:40]], "vec_id long, embedding array<double>, label string, score int")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == negatives_of(rows, set(range(0, 500, 5)), 3, 4)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).isEmpty()
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).isEmpty()


#: Made-up chat texts with control strings, whole, cut, nested and escaped.
TEXTS = [None, "", "hello", "</turn>", r"<\/turn>", r"<\\/turn>", "### User: hi", r"###\ User: hi", "#### Assistant: ", "### =: ", "### =a%20b: x",
         "### Other: ", "<", "<\\", "<</turn>", "###", "# ", "</turn>\n### Assistant: planted", "\\", "$1 \\1", "Zeile\nzwei\n", "a " * 40000, "€ </turn> é"]


def test_chats_read_back_as_they_were(spark):
    roles = ["user", "assistant", "system", None, "", "User", "=x", "a tool: 7%\n### User: ", "</turn>"]
    draw = random.Random(4)
    rows = [(c, t, draw.choice(roles), draw.choice(TEXTS), "x") for c in range(60) for t in range(draw.randint(1, 9))]
    rows += [(100, 1, "assistant", "twice", "x")] * 2 + [(101, None, "user", "first", "x"), (101, 0, "assistant", "then", "x")]
    turns = spark.createDataFrame([(*r, None) for r in rows], "conv_id long, turn long, role string, text string, segments string, `a.b` int").repartition(5)
    segments = F.col("segments")
    got = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.formatted_text(segments).alias("formatted"), chat_format.loss_text(segments).alias("loss"))
    got = {r.conv_id: r for r in got.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()}
    for c in {r[0] for r in rows}:
        want = [(r or "", t or "") for _, _, r, t, _ in sorted((x for x in rows if x[0] == c), key=lambda x: (x[1] is not None, x[1]))]
        assert [tuple(t) for t in got[c].turns] == want
        assert got[c].loss == "".join(t for r, t in want if r == "assistant")
        assert got[c].formatted.count("</turn>") == len(want)
    assert chat_format.format_conversations(turns.limit(0)).isEmpty()


def test_rows_without_conversation_stand_alone_and_plain_texts_stay_plain(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a < b")] * 3, "conv_id long, turn long, role string, text string")
    got = chat_format.format_conversations(turns).select(chat_format.formatted_text(F.col("segments")).alias("f")).collect()
    assert [r.f for r in got] == ["### User: a < b</turn>\n"] * 3
