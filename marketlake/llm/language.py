"""Tell the language of texts with a sparse linear model of character grams.

A text is lower-cased, everything but letters becomes a single space, and each
run of one to three characters is a feature, hashed to one of ``BUCKETS``. Its
weight in a text is its share of the text's grams times its inverse document
frequency. A multinomial logistic regression on these features is trained
online by follow-the-regularised-leader with an elastic-net penalty, which
leaves most weights exactly zero, and its scores are then calibrated with one
temperature on rows that it was not trained on.

Document frequencies count all training documents. The regression is fitted
on a sample of at most ``per_language`` documents of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import with_fields, without

BUCKETS = 1 << 15
PIECE = 1 << 19
UNDETERMINED = "und"
_letters: list[np.ndarray] = []


@dataclass
class LanguageModel:
    """Languages, rarity of each feature, its weight for each language, and temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def _grams(text: str) -> Iterator[np.ndarray]:
    """The feature of every gram of a whole text, in pieces of bounded size.

    A text without any letter has none.
    """
    before = np.full(2, 32, dtype=np.uint32)
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(_letter_table()[codes], codes, np.uint32(32))
        codes = codes[(codes != 32) | (np.concatenate((before[-1:], codes[:-1])) != 32)]
        if not len(codes):
            continue
        c = np.concatenate((before, codes)) * np.uint32(0x9E3779B1)
        one = c[2:]
        two = (c[1:-1] ^ (one >> np.uint32(7))) * np.uint32(0x85EBCA6B) + one
        three = (c[:-2] ^ (two >> np.uint32(9))) * np.uint32(0xC2B2AE35) + two
        yield np.concatenate([((g ^ (g >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17) for g in (one, two, three)])
        before = np.concatenate((before, codes))[-2:]


def _counts(text: str) -> np.ndarray:
    """How often a whole text has each feature."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for grams in _grams(text):
        counts += np.bincount(grams, minlength=BUCKETS)
    return counts


def _frequency_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            found += _counts(text.as_py()) > 0
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(found[used])], names=["feature", "n"])


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [_counts(text.as_py()) for text in batch.column(0)]
        used = [np.flatnonzero(c) for c in counts]
        columns = [pa.array(x, pa.list_(pa.int64())) for x in (used, [c[u] for c, u in zip(counts, used, strict=True)])]
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), *columns], names=["lang", "draw", "features", "counts"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int, l1: float, l2: float) -> np.ndarray:
    """Train on sparse rows, one at a time; the last feature is the bias."""
    alpha, beta = 0.5, 1.0
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def _best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that fits the true labels best.

    Each label counts as nearly sure only, by the number of rows that support
    it, so that a faultless sample does not lead to boundless confidence.
    """
    n, classes = scores.shape
    doubt = 1 / (n + 2)
    target = np.full((n, classes), doubt / max(1, classes - 1))
    target[np.arange(n), labels] = 1 - doubt
    tried = np.geomspace(0.01, 100, 161)
    loss = [-(target * np.log(np.maximum(_softmax(scores / t), 1e-300))).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_language_model(
    labelled: DataFrame, per_language: int = 400, epochs: int = 5, l1: float = 0.05, l2: float = 0.01
) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either, or letters, teach nothing.

    ``per_language`` bounds the documents of each language that the regression
    sees; they are chosen by a hash of the text. One in five of them only sets
    the temperature. Without any usable row the model knows no language.
    """
    usable = labelled.select("text", "lang").where(r"text IS NOT NULL AND lang IS NOT NULL AND text RLIKE '\\p{L}'")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(BUCKETS, np.float32), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    found = np.zeros(BUCKETS)
    for r in usable.select("text").mapInArrow(_frequency_rows, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        found[r.feature] = r.n
    rarity = np.log((1 + sum(sizes.values())) / (1 + found)) + 1

    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1.2 * per_language / n)])
    sample = usable.select("text", "lang", draw.alias("draw")).where(F.col("draw") < share[F.col("lang")])
    drawn = sample.mapInArrow(_sample_rows, "lang string, draw double, features array<long>, counts array<long>").collect()
    rows: dict[str, list] = {lang: [] for lang in languages}
    for r in sorted(drawn, key=lambda r: (r.draw, r.lang)):
        at = np.array(r.features)
        x = np.array(r.counts) * rarity[at]
        rows[r.lang].append((np.append(at, BUCKETS), np.append(x / np.linalg.norm(x), 0.1), languages.index(r.lang)))
    rows = {lang: own[:per_language] for lang, own in rows.items()}
    weights = _follow_leader([r for own in rows.values() for r in own[len(own) // 5 :]], len(languages), epochs, l1, l2)
    held = [r for own in rows.values() for r in own[: len(own) // 5]]
    scores = np.array([x @ weights[at] for at, x, _ in held])
    temperature = _best_temperature(scores, np.array([label for *_, label in held])) if held else 1.0
    return LanguageModel(
        languages, rarity.astype(np.float32), (weights[:-1] * rarity[:, None]).astype(np.float32), weights[-1] * 0.1, temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the calibrated chance that it is right.

    All columns stay; columns of these names are replaced. Only ``text`` is
    looked at. Null texts and texts without any letter are ``und`` with score
    0, and so is every text if the model knows no language.
    """
    docs = without(docs, "lang_pred", "score")
    at = docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chances = [], []
            for text in batch.column(at):
                counts = _counts(text.as_py() or "")
                if not model.languages or not counts.any():
                    names.append(UNDETERMINED)
                    chances.append(0.0)
                    continue
                length = np.linalg.norm(counts * model.rarity)
                chance = _softmax(((counts @ model.weights) / length + model.bias) / model.temperature)
                names.append(model.languages[int(chance.argmax())])
                chances.append(float(chance.max()))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(chances, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(label, with_fields(docs.schema, lang_pred="string", score="double"))
