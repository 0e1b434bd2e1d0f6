"""Byte-pair encoding by backtracking over longest token matches, and its inverse.

Merging pairs one by one is quadratic in the length of a piece.  Here an
Aho-Corasick automaton finds the longest token at every position, and tokens
are taken from left to right.  Two neighbours stay only if no merge would have
crossed the border between them, which the merge table tells; otherwise the
encoder steps back to the next shorter token.  Every prefix of a piece has one
valid encoding, so no position is tried twice and the result is exactly that
of the merges.

The tokenizer file is read once by the driver and broadcast (a vocabulary has
a fixed size of a few megabytes); executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tallyframe.llm.text import free_name, read_table
from tallyframe.llm.workers import arrow_udf

# Below this code point (Latin, Greek and Cyrillic), all Unicode versions class characters alike.
SETTLED = 0x530
# Encoded pieces that a Python worker remembers; the memory it takes is bounded, the result the same.
REMEMBERED = 400_000


def _class(*kinds: str) -> str:
    """The settled characters of some Unicode categories, as the inside of a regular expression's class."""
    return "".join(re.escape(c) for c in map(chr, range(SETTLED)) if unicodedata.category(c)[0] in kinds)


# The split of byte-level tokenizers: contractions, letters, numbers, other signs, white space.
_L, _N, _S = _class("L"), _class("N"), r"\t-\r \x85\xa0"
PIECES = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairTable(dict):
    """Pair compatibility, worked out when a pair first occurs; it starts anew when it has a million pairs."""

    def __init__(self, rule) -> None:
        super().__init__()
        self.rule = rule

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 1_000_000:
            self.clear()
        self[pair] = known = self.rule(*pair)
        return known


class BytePairs:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        letters = byte_letters()
        plain = {word: i for word, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_bytes = {i: bytes(letters[c] for c in word) for word, i in plain.items() if word not in special}
        as_bytes |= {i: word.encode() for word, i in special.items()}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        # Offset table: token i is spelled[starts[i]:starts[i + 1]].
        size = max(as_bytes) + 1
        self.lengths = np.array([len(as_bytes.get(i, b"")) for i in range(size)], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.spelled = np.frombuffer(b"".join(as_bytes.get(i, b"") for i in range(size)), np.uint8)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(plain[a], plain[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {plain[a + b]: (plain[a], plain[b]) for a, b in reversed(pairs)}
        self.matcher = ahocorasick.Automaton()
        known = {as_bytes[i].decode("latin-1"): i for word, i in plain.items() if word not in special}
        for word, i in known.items():
            self.matcher.add_word(word, i)
        self.matcher.make_automaton()
        # The longest token that is a proper prefix of each token, -1 for single bytes.
        self.shorter = {i: next((known[w[:n]] for n in range(len(w) - 1, 0, -1) if w[:n] in known), -1) for w, i in known.items()}
        self.length = {i: len(w) for w, i in known.items()}
        self.fits = PairTable(self._fits)
        self.seen: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge while ``token`` was merged, each with the rank that ended it."""
        edge, ended = [], float("inf")
        while True:
            edge.append((token, ended))
            if token not in self.parts:
                return edge
            ended = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two tokens; of equal ranks, the left merge comes first."""
        return not any(
            (u, v) in self.rank and self.rank[u, v] < u_ended and self.rank[u, v] <= v_ended
            for u, u_ended in self._edge(left, 1) for v, v_ended in self._edge(right, 0))

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece, whose bytes are given as Latin-1 characters."""
        tokens = [token for _, token in self.matcher.iter_long(piece)]
        fits = self.fits
        for pair in zip(tokens, tokens[1:]):
            if not fits[pair]:
                return self._backtrack(piece)
        return tokens

    def _backtrack(self, piece: str) -> list[int]:
        fits, shorter, length = self.fits, self.shorter, self.length
        longest = [0] * len(piece)
        for end, token in self.matcher.iter(piece):
            longest[end - length[token] + 1] = token  # a later end is a longer match
        taken: list[int] = []
        closed = set()
        at, token = 0, longest[0]
        while True:
            end = at + length[token]
            if end not in closed and (not taken or fits[taken[-1], token]):
                taken.append(token)
                if end == len(piece):
                    return taken
                at, token = end, longest[end]
            else:
                token = shorter[token]
                while token < 0:  # nothing fits here: give up this position and shorten the token before it
                    closed.add(at)
                    token = taken.pop()
                    at -= length[token]
                    token = shorter[token]

    def _piece(self, piece: str) -> bytes:
        ids = array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
        if len(self.seen) >= REMEMBERED:
            self.seen.clear()
        if len(piece) <= 64:
            self.seen[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        out = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], np.int32).tobytes())
            elif part:
                seen = self.seen
                out += [seen.get(p) or self._piece(p) for p in split_pieces(part)]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that tokens spell; ids outside the vocabulary are skipped, broken UTF-8 is replaced."""
        ids = ids[(ids >= 0) & (ids < len(self.lengths))]
        spelled = []
        for k in range(0, len(ids), 1 << 18):  # bounded arrays, however long the text
            part = ids[k:k + (1 << 18)]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            if len(part):
                spelled.append(self.spelled[np.repeat(self.starts[part] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(spelled).decode("utf-8", errors="replace")


def split_pieces(text: str) -> list[str]:
    """Pieces that are merged apart from each other."""
    if text.isascii() or ord(max(text)) < SETTLED:
        return PIECES.findall(text)
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]


@lru_cache(maxsize=2)
def _tables(source: str) -> BytePairs:
    return BytePairs(source)


class Codec:
    """Column functions that encode and decode with one tokenizer file.

    ``encode``: text to array<int>, special tokens' strings to their ids; an
    empty or null text gives an empty array.  ``decode``: the inverse, exact
    for every text; a null array gives an empty text.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            source = spark.sparkContext.broadcast(f.read())

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            tables = _tables(source.value)
            ids = [tables.encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

        @arrow_udf("string")
        def decode(tokens: pa.Array) -> pa.Array:
            tables = _tables(source.value)
            return pa.array([tables.decode(t.values.to_numpy(zero_copy_only=False)) if t.is_valid else "" for t in tokens], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, tokens: Column) -> Column:
        return self._decode(tokens)


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``; other columns and all rows stay as they are.

    Should the table have columns of these names, the new ones get a number at the end.
    """
    codec = Codec(docs.sparkSession, tokenizer_file or default_tokenizer())
    ids, decoded = free_name(docs, "token_ids"), free_name(docs, "decoded_text")
    return docs.withColumn(ids, codec.encode(F.col(text))).withColumn(decoded, codec.decode(F.col(ids)))


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text they decode to."""
    coded = encode_documents(docs.select("doc_id", "text"), tokenizer_file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, root, "documents"))
