"""Toxic documents by weak supervision.

Texts are read in passages of similar length.  Words and word beginnings that
are much more frequent in passages of documents labelled as toxic become
voters.  A generative model then treats the true label as unknown:
expectation-maximisation estimates how often each voter speaks up in toxic and
in clean passages, and voters that speak up together share their weight.  Its
posterior labels train a linear classifier, which scores every passage.

A document's odds are the mean of its passages' odds, as if one passage at an
unknown place decided.  A clearly toxic passage thus shows in a long document,
while the chance hits of clean passages don't add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.learning import bounded_sample, follow_the_leader, held_out, with_bias
from tallyframe.llm.text import PLAIN_WORDS, free_name, read_table, utf8
from tallyframe.llm.workers import arrow_udf, send_package
from tallyframe.session import shared_dir

#: Bytes of the word beginnings that count as features besides whole words.
BEGINNINGS = (5, 6, 7, 8)
#: Words from the start of a passage to the start of the next; passages have twice as many.
STEP = 200


def passages_of(text: bytes) -> list[set[bytes]]:
    """The distinct words of each passage; passages overlap by half, and a text without words has an empty one."""
    words = text.translate(PLAIN_WORDS).split()
    runs = [set(words[i:i + STEP]) for i in range(0, len(words), STEP)] or [set()]
    return [a | b for a, b in zip(runs, runs[1:])] or runs


def strings_of(words: Iterable[bytes]) -> set[bytes]:
    """Words, and their beginnings with an asterisk, which no word has."""
    words = set(words)
    return words | {w[:n] + b"*" for w in words for n in BEGINNINGS if len(w) > n}


class Lexicon:
    """Numbers the strings of the voters from 1."""

    def __init__(self, strings: list[bytes]) -> None:
        self.places = {s: i for i, s in enumerate(strings, 1)}
        self.starts = {s[:BEGINNINGS[0]] for s in strings}  # most words are ruled out by their start

    def voters_in(self, words: set[bytes]) -> list[int]:
        found = strings_of(w for w in words if w[:BEGINNINGS[0]] in self.starts)
        return sorted(self.places[s] for s in found if s in self.places)


@dataclass
class ToxicityModel:
    """Weights of the voters by their number; the first one is the bias."""

    lexicon: Lexicon
    weights: np.ndarray

    def log_odds(self, text: bytes) -> float:
        odds = [self.weights[0] + self.weights[self.lexicon.voters_in(words)].sum() for words in passages_of(text)]
        return float(np.logaddexp.reduce(odds) - np.log(len(odds)))


def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of clean and of toxic documents that contain each string; the empty string counts all passages."""
    for batch in batches:
        seen = Counter(), Counter()
        for text, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            for words in passages_of(text):
                seen[toxic].update(strings_of(words))
                seen[toxic][b""] += 1
        for toxic, counts in enumerate(seen):
            n = pa.array(counts.values(), pa.int64())
            none = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), *((none, n) if toxic else (n, none))], ["string", "clean", "toxic"])


def choose_voters(sample: DataFrame, most: int, least_rows: int = 3) -> list[bytes]:
    """The strings that speak most clearly for toxic passages, by a lower bound of their smoothed log odds.

    ``sample`` has texts and their 0/1 labels, some of each.  The bound lies
    four standard errors down for a string to be chosen at all, as tens of
    thousands are tried, and two for its rank.
    """
    send_package(sample.sparkSession)
    counts = sample.mapInArrow(count_strings, "string binary, clean long, toxic long").groupBy("string").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= least_rows).toArrow()
    strings = counts["string"].to_pylist()
    if b"" not in strings:
        return []
    seen = [counts[side].to_numpy() for side in ("clean", "toxic")]
    totals = [s[strings.index(b"")] for s in seen]
    odds = [np.log((s + 0.5) / (n - s + 0.5)) for s, n in zip(seen, totals)]
    error = np.sqrt(sum(1 / (s + 0.5) + 1 / (n - s + 0.5) for s, n in zip(seen, totals)))
    lead = odds[1] - odds[0]
    rank = np.where(lead > 4 * error, lead - 2 * error, 0)
    rank[strings.index(b"")] = 0
    best = sorted((-r, s) for r, s in zip(rank.tolist(), strings) if r > 0)
    return [s for _, s in best[:most]]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of the toxic class for each row of 0/1 ``votes``, by a generative model of the voters.

    Given the class, a voter speaks up with a probability of its own; when it
    is silent it abstains.  The human ``labels`` are one more voter, whose
    accuracy is estimated like that of the others.  Voters that are correlated
    within the classes share their weight, as they repeat each other.
    """
    human = np.where(labels == 1, 1, -1)
    quiet = votes.sum(axis=1) == 0
    p = np.where(labels == 1, 0.9, 0.1)
    for _ in range(rounds):
        classes = np.stack([1 - p, p])
        mass = classes.sum(axis=1)
        speaks = (classes @ votes + 0.2) / (mass[:, None] + 1)
        within = np.zeros((votes.shape[1],) * 2)
        for k in (0, 1):
            off = (votes - speaks[k]) * np.sqrt(classes[k])[:, None]
            spread = np.sqrt((off * off).sum(axis=0)) + 1e-9
            within += (off.T @ off) / np.outer(spread, spread) * mass[k] / len(p)
        weight = 1 / np.where(within > 0.5, within, 0).sum(axis=1).clip(1)
        trust = np.clip(np.where(labels == 1, p, 1 - p).mean(), 0.6, 0.97)
        silence = np.log((classes[1] @ quiet + 0.1) / (classes[0] @ quiet + 0.1))
        odds = silence + votes @ (weight * np.log(speaks[1] / speaks[0])) + human * np.log(trust / (1 - trust))
        p, before = 1 / (1 + np.exp(-np.clip(odds, -30, 30))), p
        if np.abs(p - before).max() < 1e-4:
            break
    return p


def fit(rows: list[np.ndarray], toxic: np.ndarray, voters: int) -> np.ndarray:
    """Weights of the bias and of each voter, from the voters that speak up in each row and the rows' 0/1 labels."""
    votes = np.zeros((len(rows), voters))
    for i, at in enumerate(rows):
        votes[i, at - 1] = 1
    soft = posterior_labels(votes, toxic)
    both = follow_the_leader([with_bias(at, np.ones(len(at))) for at in rows], np.stack([1 - soft, soft], axis=1),
                             voters + 1, epochs=8, l1=0.1, l2=0.1)
    return (both[:, 1] - both[:, 0]).astype(np.float64)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000, id_column: str = "doc_id",
                   text: str = "text", label: str = "toxic", voters: int = 300) -> ToxicityModel | None:
    """A classifier learned from at most about ``per_label`` labelled documents of each kind.

    ``labels`` has an id and a 0/1 label; rows without either are ignored, and a
    repeated id counts as toxic if any of its rows does.  None if the documents
    don't have labels of both kinds.  Voters are chosen from all passages of
    these documents; the fit sees at most about ``2 * per_label`` of each kind.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isin(0, 1)).groupBy(id_column).agg(
        F.max(label).cast("int").alias("known_toxic"))
    picked = F.broadcast(bounded_sample(known, "known_toxic", id_column, per_label))  # bounded by the sample
    shared_dir(docs.sparkSession)
    sample = docs.select(id_column, text).join(picked, id_column).checkpoint()
    if sample.select("known_toxic").distinct().count() < 2:
        return None
    lexicon = Lexicon(choose_voters(sample.select(text, "known_toxic"), voters))

    @arrow_udf("array<array<int>>")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array([[lexicon.voters_in(words) for words in passages_of(t)] for t in utf8(texts)],
                        pa.list_(pa.list_(pa.int32())))

    passages = sample.select(id_column, "known_toxic", F.posexplode(votes(F.col(text))).alias("part", "votes")).select(
        F.struct(id_column, "part").alias("passage"), "known_toxic", "votes")
    rows = bounded_sample(passages, "known_toxic", "passage", 2 * per_label).orderBy("passage").select(
        "votes", "known_toxic").toArrow()
    return ToxicityModel(lexicon, fit([r.values.to_numpy().astype(np.int64) for c in rows["votes"].chunks for r in c],
                                      rows["known_toxic"].to_numpy(), len(lexicon.places)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; all rows and columns stay.

    Null and empty texts get the score of a text without known words.  Without
    a classifier every score is 0.  Should there be a column ``toxicity``, the
    new one gets a number at the end.
    """
    name = free_name(docs, "toxicity")
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of bounded size

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = np.array([shared.value.log_odds(t) for t in utf8(texts)], np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())

    return docs.withColumn(name, score(F.col(text)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its score; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
