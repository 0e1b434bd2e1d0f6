"""Personal data by its format, and by the words around it.

E-mail addresses, IP addresses, card and phone numbers have formats that can be
checked.  They are the seeds, and so are long keys of mixed letters and digits:
words that stand before many different seeds of one kind, and before little
else, become patterns.  Patterns and the
identifiers behind them form a graph in which both are scored in turns: a
pattern is as good as its identifiers, an identifier as good as its patterns.
Keys, and identifiers without a known format, are reported where good patterns
introduce them; a key elsewhere may be harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import read_table
from tallyframe.llm.workers import arrow_udf
from tallyframe.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
#: Keys, tokens and passwords; found by their context only.
SECRET = "secret"
# An address is found from its @, so that long runs of letters cost no more than others.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Identifiers without a known format are one or more such groups, with four digits at least in all.
GROUP = re.compile(r"[A-Za-z0-9_/#.:-]+")
DIGIT = re.compile(r"[0-9]")
KEY = re.compile(r"(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{20,200}")
#: What may stand between two groups; bank codes in account numbers have no digits.
JOINT = re.compile(r" (?:[A-Z]{1,4} )?")
#: Letters and digits of the longest account numbers; longer runs of groups are lists, whose groups stand alone.
LONGEST_GROUPED = 34
#: What introduces an identifier: a label with its punctuation, such as ``token = "``, or else two words.
LABEL = re.compile(r"(\w+)\s?([=:#][\s=:#\"']{0,3})\Z")
WORDS_BEFORE = re.compile(r"(\w+)\W{0,3}(\w+)\W{0,4}\Z")

MENTIONS = "array<struct<kind:string,start:int,stop:int,context:string,identifier:string>>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def formatted(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of everything whose format shows what it is; leftmost matches of each kind."""
    if "@" in text:
        last = 0
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
                start -= 1
            if start < m.start():
                last = m.end()
                yield "email", start, last
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(number := digits_of(m[0])) <= 19 and passes_luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()


def grouped(text: str, known: list[tuple[str, int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Start and end of the groups outside ``known`` data, those that are joined in one list."""
    run, at = [], 0
    for m in GROUP.finditer(text):
        if not DIGIT.search(m[0]):
            continue
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if any(k[1] < m.end() for k in known[at:at + 1]):
            continue
        # Punctuation at the end of a group, or at the start of the next, parts them.
        if run and not (text[run[-1][1] - 1].isalnum() and m[0][0].isalnum() and JOINT.fullmatch(text, run[-1][1], m.start())):
            yield run
            run = []
        run.append(m.span())
    if run:
        yield run


def other_identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of everything outside ``known`` data that may be an identifier."""
    for run in grouped(text, known):
        start, stop = run[0][0], run[-1][1]
        whole = stop - start <= 2 * LONGEST_GROUPED and sum(map(str.isalnum, text[start:stop])) <= LONGEST_GROUPED
        for a, b in [(start, stop)] if whole else run:
            if len(digits_of(text[a:b])) >= 4:
                yield a, b


def mentions_of(text: str) -> list[dict]:
    """Formatted data, keys, and other possible identifiers (of kind null), each with what introduces it."""
    known = sorted(formatted(text), key=lambda f: (f[1], KINDS.index(f[0])))
    others = [(SECRET if KEY.fullmatch(text, *span) else None, *span) for span in other_identifiers(text, known)]
    out = []
    for kind, start, stop in known + others:
        before = text[max(0, start - 60):start]
        words = LABEL.search(before) or WORDS_BEFORE.search(before)
        out.append({"kind": kind, "start": start, "stop": stop, "identifier": text[start:stop],
                    "context": " ".join("".join(part.split()) for part in words.groups()).lower() if words else None})
    return out


def find_mentions(text: Column) -> Column:
    @arrow_udf(MENTIONS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("context", pa.string()),
                          ("identifier", pa.string())])
        return pa.array([mentions_of(t or "") for t in texts.to_pylist()], pa.list_(kind))

    return find(text)


def unproven(kind: Column) -> Column:
    """Whether only its context can tell that something is personal data."""
    return kind.isNull() | (kind == SECRET)


def trusted_identifiers(mentions: DataFrame, rounds: int = 3, least: int = 3, trust: float = 0.8) -> DataFrame:
    """Keys and identifiers without a known format, each with the ``kind`` whose patterns introduce it.

    ``mentions`` has ``kind`` (or null), ``context`` and ``identifier``.  A
    pattern needs ``least`` different trusted identifiers, and both patterns and
    identifiers need a score of ``trust``.
    """
    edges = mentions.where("context is not null").groupBy("context", "identifier").agg(F.max("kind").alias("kind"))
    seeds = edges.where("kind is not null").select("identifier", "kind", F.lit(1.0).alias("score")).distinct()
    found = None
    for turn in range(rounds):
        known = seeds if found is None else seeds.union(found.join(seeds, "identifier", "left_anti"))
        # A pattern's score for a kind: what its identifiers are worth, over all identifiers that it introduces.
        sizes = edges.groupBy("context").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        patterns = edges.drop("kind").join(known, "identifier").groupBy("context", "kind").agg(
            F.sum("score").alias("worth"), F.count(F.lit(1)).alias("support")).where(F.col("support") >= least)
        patterns = patterns.join(sizes, "context").select("context", "kind", (F.col("worth") / F.col("n")).alias("quality"))
        # An identifier's score: the mean over all patterns that introduce it; others count as zero.
        candidates = edges.where(unproven(F.col("kind"))).select("identifier", "context")
        scored = candidates.join(patterns, "context", "left").groupBy("identifier").agg(
            F.max_by("kind", "quality").alias("kind"), F.avg(F.coalesce("quality", F.lit(0.0))).alias("score"))
        # Until the last turn, fair scores are enough to take part in the scoring of patterns.
        found = scored.where(F.col("score") >= (0.5 if turn < rounds - 1 else trust)).select("identifier", "kind", "score").checkpoint()
    return found.select("identifier", "kind")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then by kind as listed."""
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its ``id``, ``formatted`` spans, and ``learned`` spans that only their context gives away.

    Spans count characters and end exclusively.  Null and empty texts have none.
    Every row is searched on its own, whether its id is null or repeated.
    """
    shared_dir(docs.sparkSession)
    found = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                        find_mentions(F.col(text)).alias("mentions")).checkpoint()
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    learned = mentions.where(unproven(F.col("kind"))).drop("kind").join(trusted_identifiers(mentions), "identifier").groupBy("row").agg(
        F.collect_set(F.struct("kind", "start", "stop")).alias("learned"))
    spans = F.transform(F.filter("mentions", lambda m: ~unproven(m["kind"])), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return found.select("id", "row", spans.alias("formatted")).join(learned, "row", "left").select(
        "id", "formatted", F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,stop:int>>")).alias("learned"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: formatted data by kind, and digest and list of all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("formatted", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, KINDS), F.sha2(span_list(F.col("formatted")), 256).alias("base_sha256"),
        span_list(F.concat("formatted", "learned")).alias("spans"))
