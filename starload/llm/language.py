"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character 1- to 3-grams hashed to a fixed number of
columns. Document frequencies are counted over all labelled texts. The weights are fitted
by follow-the-regularised-leader with an elastic-net penalty on a bounded sample of them,
and a temperature is fitted on a part of the sample that the weights have not seen, so
that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.words import add_columns, limit_batches
from starload.session import store

COLUMNS = 1 << 13
NGRAM = 3
#: Labelled texts that the weights are fitted on, about, over all languages together.
SAMPLE = 8000
UNKNOWN = "und"
#: Greatest score below which a text may count as in no known language.
LIMIT = 0.6
#: Least share of letters among the characters of a text in some language, without white space.
LETTERS = 0.1
_BLOCK_CHARS, _BLOCK_ROWS = 1 << 20, 128


def ngram_counts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """``first row, counts (rows x COLUMNS)`` of blocks of texts, over their whole length.

    Case is ignored; ASCII characters that aren't letters count as spaces.
    """
    start = 0
    while start < len(texts):
        rows, size = [], 0
        while start + len(rows) < len(texts) and len(rows) < _BLOCK_ROWS and (not rows or size < _BLOCK_CHARS):
            rows.append((texts[start + len(rows)] or "").lower())
            size += len(rows[-1])
        gap = " " * NGRAM
        code = np.frombuffer((gap.join(rows) + gap).encode("utf-32-le", "replace"), np.uint32)
        code = np.where((code < 97) | ((code > 122) & (code < 128)), np.uint32(32), code)
        lengths = np.array([len(r) for r in rows])
        base = np.repeat(np.arange(len(rows)) * COLUMNS, lengths + NGRAM)
        real = np.ones(len(code), bool)
        ends = np.cumsum(lengths + NGRAM)
        for k in range(1, NGRAM + 1):
            real[ends - k] = False
        at = np.flatnonzero(real)
        counts = np.zeros(len(rows) * COLUMNS, np.int64)
        gram = np.zeros(len(at), np.uint32)
        for n in range(NGRAM):
            gram = (gram + code[at + n] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            counts += np.bincount(base[at] + (gram >> np.uint32(32 - 13)), minlength=len(counts))
        yield start, counts.reshape(len(rows), COLUMNS)
        start += len(rows)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0

    def scale(self, counts: np.ndarray) -> np.ndarray:
        x = np.sqrt(counts, dtype=np.float32) * self.idf
        return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(x @ self.weights / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def fit_ftrl(batches: Iterator[tuple[np.ndarray, np.ndarray]], columns: int, classes: int, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights (columns x classes) after one FTRL-proximal pass over ``(x, labels)`` batches."""
    z, n = np.zeros((columns, classes)), np.zeros((columns, classes))
    w = np.zeros((columns, classes))
    for x, label in batches:
        error = _softmax(x @ w)
        error[np.arange(len(label)), label] -= 1
        gradient = x.T @ error
        z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / alpha * w
        n += gradient**2
        w = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    return w.astype(np.float32)


_SPARSE = T.StructType([T.StructField("lang", T.StringType()), T.StructField("at", T.ArrayType(T.IntegerType())),
                        T.StructField("n", T.ArrayType(T.IntegerType()))])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of n-gram counts for each sampled text, and one without ``lang`` with the
    document frequencies of all texts of the partition."""
    seen, texts = np.zeros(COLUMNS, np.int64), 0
    schema = pa.schema([("lang", pa.string()), ("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))])

    def row(lang: str | None, counts: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(counts)
        return pa.RecordBatch.from_pylist([{"lang": lang, "at": at.astype(np.int32), "n": counts[at].astype(np.int32)}], schema)

    for batch in batches:
        langs = [lang if chosen else None for lang, chosen in zip(batch["lang"].to_pylist(), batch["chosen"].to_pylist())]
        for start, counts in ngram_counts(batch["text"].to_pylist()):
            seen += (counts > 0).sum(axis=0)
            texts += len(counts)
            for k, lang in enumerate(langs[start : start + len(counts)]):
                if lang is not None:
                    yield row(lang, counts[k])
    yield row(None, np.append(seen, texts))


def train(labelled: DataFrame, sample: int = SAMPLE, passes: int = 5, seed: int = 3) -> LanguageModel:
    """Fit a model to ``doc_id, text, lang``; rows without a text or language are ignored.

    Languages get equal parts of the sample as far as they have texts. Without any
    labelled text the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    langs = store(labelled.groupBy("lang").count(), "languages")
    known = langs.count()
    part = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.join(langs, "lang").withColumn("chosen", part < F.lit(sample / max(known, 1)) / F.col("count"))
    limit_batches(rows)
    counted = store(rows.select("lang", "text", "chosen").mapInArrow(_count_features, _SPARSE), "ngram-counts")
    seen = counted.where("lang is null").select(F.explode(F.arrays_zip("at", "n")).alias("f")).groupBy("f.at").agg(
        F.sum("f.n").alias("n")).collect()  # one row per feature column
    frequency = np.zeros(COLUMNS + 1)
    for at, n in seen:
        frequency[at] = n
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32) + 1
    drawn = counted.where("lang is not null").orderBy(F.xxhash64("lang", "at", "n")).toArrow()  # the bounded sample
    model = LanguageModel(sorted(set(drawn["lang"].to_pylist())), idf, np.zeros((COLUMNS, 0), np.float32))
    if not model.languages:
        return model
    label = np.array([model.languages.index(x) for x in drawn["lang"].to_pylist()])
    at, n = (drawn[c].combine_chunks() for c in ("at", "n"))

    def dense(picked: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(picked), COLUMNS))
        for k, i in enumerate(picked.tolist()):
            counts[k, at[i].values.to_numpy()] = n[i].values.to_numpy()
        return model.scale(counts)

    held = np.arange(len(label)) % 5 == 4
    rng = np.random.default_rng(seed)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(passes):
            order = rng.permutation(np.flatnonzero(~held))
            for k in range(0, len(order), 64):
                yield dense(order[k : k + 64]), label[order[k : k + 64]]

    model.weights = fit_ftrl(batches(), COLUMNS, len(model.languages))
    kept = np.flatnonzero(held)
    if len(kept):
        scores = np.concatenate([dense(kept[k : k + 64]) @ model.weights for k in range(0, len(kept), 64)])
        steps = np.geomspace(0.1, 5, 40)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(kept)), label[kept]] + 1e-12).mean() for t in steps]
        model.temperature = float(steps[int(np.argmin(loss))])
        model.limit = min(LIMIT, 0.9 * float(np.quantile(_softmax(scores / model.temperature).max(axis=1), 0.001)))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of the predicted language.

    Texts that are NULL or have no letter are ``und`` with score 0, as is every text if the
    model knows no language. Columns of the same names are replaced, all others stay.
    """
    def compute():
        def step(batch: pa.RecordBatch) -> list:
            texts = batch["text"].to_pylist()
            found, score = [], []
            for start, counts in ngram_counts(texts):
                if not model.languages:
                    found += [UNKNOWN] * len(counts)
                    score += [0.0] * len(counts)
                    continue
                p = model.probabilities(model.scale(counts))
                for text, best, value in zip(texts[start:], p.argmax(axis=1).tolist(), p.max(axis=1).tolist()):
                    letter = text is not None and any(map(str.isalpha, text))
                    found.append(model.languages[best] if letter else UNKNOWN)
                    score.append(min(value, 1.0) if letter else 0.0)
            return [found, score]
        return step

    return add_columns(docs, T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]), compute)


def identified_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that are in a language the model knows, with their own columns.

    Letter noise and texts in other languages score below ``model.limit``, which nearly all
    documents that the model was calibrated on exceed. Rows of numbers and marks with hardly
    a letter are in no language either.
    """
    found = identify(docs.select(F.struct("*").alias("row"), "text"), model)
    letters = F.char_length(F.regexp_replace("text", r"\P{L}+", "")) >= LETTERS * F.char_length(F.regexp_replace("text", r"\s+", ""))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.limit) & letters).select("row.*")
