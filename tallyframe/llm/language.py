"""Language identification from character n-grams.

Texts become TF-IDF vectors over hashed runs of one to four characters.  A
multinomial logistic regression with few non-zero weights is fitted by
follow-the-regularised-leader, and a temperature, chosen on rows that the fit
has not seen, makes its probabilities honest.  Document frequencies come from
all documents that may be learned from; the regression sees a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.learning import bounded_sample, follow_the_leader, held_out, softmax, with_bias
from tallyframe.llm.text import free_name, read_table
from tallyframe.llm.workers import arrow_udf, send_package

#: Hashed n-grams have BITS bits; in the weights, index 0 is the bias and n-gram i has index i + 1.
BITS = 14
SIZE = 1 << BITS
LONGEST = 3
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: the lower-case letter, or a space if it is none."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of the lower-case letters occurs; None without any letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not len(codes) or codes.max() == 32:
        return None
    letter = codes != 32
    letter[1:] |= letter[:-1]  # of several spaces, one stays
    codes = codes[letter]
    run, hashed = codes, []
    for n in range(1, min(LONGEST, len(codes)) + 1):
        hashed.append((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        run = run[:-1] * np.uint32(0x01000193) + codes[n:]
    return np.bincount(np.concatenate(hashed), minlength=SIZE)


def tf_idf(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times inverse document frequency, all vectors of one length."""
    x = np.log1p(counts) * idf[at]
    return (x * (10 / (np.sqrt(x @ x) + 1e-9))).astype(np.float32)


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """Documents that contain each n-gram, and documents with any, over all rows."""
    send_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                counts = ngram_counts(t)
                if counts is not None:
                    seen[:SIZE] += counts > 0
                    seen[SIZE] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["at", "n"])

    rows = docs.select(text).mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(SIZE + 1, np.int64)
    seen[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return seen[:SIZE], int(seen[SIZE])


def learn_languages(docs: DataFrame, per_language: int = 800, text: str = "text", language: str = "lang",
                    id_column: str = "doc_id") -> LanguageModel | None:
    """A model from documents whose language is known; None if there are none with letters.

    Document frequencies cover all of these documents; the regression is fitted
    on at most about ``per_language`` of each language.
    """
    known = docs.where(F.col(language).isNotNull())
    seen, total = document_frequencies(known, text)
    if not total:
        return None
    idf = np.log((1 + total) / (1 + seen)) + 1

    @arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        """N-gram indices, then their counts."""
        rows = [ngram_counts(t) for t in texts.to_pylist()]
        return pa.array([None if c is None else np.concatenate([np.flatnonzero(c), c[c > 0]]) for c in rows], pa.list_(pa.int32()))

    sample = bounded_sample(known, language, id_column, per_language).orderBy(id_column).select(
        features(F.col(text)).alias("f"), F.col(language).alias("l")).where("f is not null").toArrow()
    names = sample["l"].to_pylist()
    languages = sorted(set(names))
    rows = []
    for chunk in sample["f"].chunks:
        for f in chunk:
            at, n = f.values.to_numpy().reshape(2, -1)
            rows.append(with_bias(at + 1, tf_idf(at, n, idf)))
    targets = np.eye(len(languages), dtype=np.float32)[[languages.index(n) for n in names]]
    # A fifth of the sample is kept for the temperature.
    fitted = np.arange(len(rows)) % 5 > 0 if len(rows) >= 10 else np.ones(len(rows), bool)
    weights = follow_the_leader([r for r, f in zip(rows, fitted) if f], targets[fitted], SIZE + 1, epochs=3, l1=0.3)
    rest = ~fitted if len(rows) >= 10 else fitted
    logits = np.array([x @ weights[at] for (at, x), r in zip(rows, rest) if r])
    choices = np.geomspace(0.25, 8, 60)
    loss = [-np.log((softmax(logits / t) * targets[rest]).sum(axis=1) + 1e-12).mean() for t in choices]
    return LanguageModel(languages, idf, weights, float(choices[int(np.argmin(loss))]))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``language`` (struct of name and probability); all rows and columns stay.

    Texts that are null or have no letters get ``und`` with a probability of 0,
    as does every text without a model.  Should there be a column ``language``,
    the new one gets a number at the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @arrow_udf("struct<name:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        m, names, scores = shared.value, [], []
        for t in texts.to_pylist():
            counts = ngram_counts(t) if m else None
            if counts is None:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.flatnonzero(counts)
            p = softmax((tf_idf(at, counts[at], m.idf) @ m.weights[at + 1] + m.weights[0]) / m.temperature)
            names.append(m.languages[int(p.argmax())])
            scores.append(min(1.0, float(p.max())))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return docs.withColumn(free_name(docs, "language"), identify(F.col(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held = held_out(F.col("doc_id"), 4, 2)
    return identify_languages(docs, learn_languages(docs.where(~held))).select(
        "doc_id", held.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))
