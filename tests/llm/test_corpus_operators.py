"""Corpus operators against plain Python on small rows made up for the test, odd ones included."""

import os
import random
import re
import subprocess
import sys
from pathlib import Path

import pytest
import xxhash
from tokenizers import Tokenizer

from tallyframe.llm import bpe, decontaminate, exact_dedup, pii, repeats, simhash
from tallyframe.llm.components import connected_components

WORDS = ["the", "The", "a", "Straße", "x1", "over", "été", "don't", "42", "lazy"]


def corpus(spark, seed=1):
    """Random texts with copies, shared passages, odd white space, nulls, and a column that clashes with results."""
    draw = random.Random(seed)
    shared = " ".join(draw.choices(WORDS, k=30))
    texts = [None, "", "  \n", "a", "<|endoftext|> ha", "no\tspace here 漢字 🙂", "word " * 3000]
    for _ in range(60):
        text = draw.choice([" ", "\n", "  "]).join(draw.choices(WORDS, k=draw.randint(1, 80)))
        texts.append(draw.choice([text, text + " " + shared, texts[-1] or "", (texts[-1] or "").replace(" ", "  ")]))
    rows = [(i * 3 % 67, t, "old") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, passages string").repartition(3)


def test_tokens_equal_the_merges_and_decode_to_the_text(spark):
    rows, docs = corpus(spark)
    reference = Tokenizer.from_file(bpe.default_tokenizer())
    got = {r["doc_id"]: r for r in bpe.encode_documents(docs).collect()}
    for i, text, _ in rows:
        assert got[i]["token_ids"] == reference.encode(text or "", add_special_tokens=False).ids
        assert got[i]["decoded_text"] == (text or "")


def test_every_benchmark_passage_is_found(spark):
    rows, docs = corpus(spark)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, rows[20][1]), (2, "Été lazy"), (3, "..."), (None, rows[30][1]), (4, None), (2, "Été lazy"), (5, "42")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (16_000_000, 40):  # in one block, and in several
        found = decontaminate.find_passages(docs, bench, length=6, block_bytes=size)
        got = {r["doc_id"]: r["passages_1"] for r in found.collect()}
        for i, text, _ in rows:
            text, hit, names = words(text), set(), set()
            for name, item in items:
                item = words(item)
                for k in range(max(1, len(item) - 5)) if item else ():
                    window = item[k:k + 6]
                    for at in range(len(text) - len(window) + 1):
                        if text[at:at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            names |= {str(name)} if name is not None else set()
            assert {w for s in got[i]["spans"] for w in range(s["start"], s["stop"])} == hit
            assert got[i]["items"] == sorted(names) and got[i]["n_words"] == len(text)


def test_several_benchmark_blocks_need_no_settings(tmp_path):
    # A process of its own, without the machine's defaults, as these and the other tests set a checkpoint folder.
    code = """
from pyspark.sql import SparkSession
from tallyframe.llm.decontaminate import find_passages
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
bench = spark.createDataFrame([(7, "one two"), (8, "three four")], "item_id long, text string")
print(find_passages(docs, bench, length=2, block_bytes=1).first()["passages"]["items"])
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=Path(__file__).parents[2],
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
    assert done.stdout.strip() == "['7', '8']", done.stderr[-2000:]


def test_passages_that_many_items_share_name_them_all():
    items = [(str(i), b"one two three four five") for i in range(300)] + [(None, b"two three four"), ("x", b"three")]
    search = decontaminate.WindowSearch(items, 4)
    spans, names = search.find(b"zero one two three four none".split())
    assert decontaminate.joined(spans) == [(1, 5)] and names == {str(i) for i in range(300)} | {"x"}
    assert search.find([]) == ([], set())


def test_texts_of_one_group_are_counted_over_all_parts(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same  text', concat('text ', id)) as text", "1 as part")
    got = exact_dedup.mark_copies(docs).where("copy.group_size > 1")
    assert got.selectExpr("count(*)", "min(copy.group_size)", "max(copy.keep_id)", "count_if(copy.kept)").first() == (1667, 1667, 0, 1)


def test_chunks_resume_after_an_insertion_in_any_script(spark):
    draw = random.Random(2)
    text = "".join(chr(draw.randint(0x4E00, 0x4E80)) for _ in range(40_000))  # no sentence ends, no spaces
    rows = spark.createDataFrame([(text,), ("新" + text,)], "text string").select(exact_dedup.chunks("text").alias("c")).collect()
    first, second = (set(r["c"]) for r in rows)
    assert "".join(rows[0]["c"]) == text and len(first & second) > len(first) / 2


@pytest.mark.parametrize("window", [3, 7, 20])  # one, two and three levels
def test_words_of_earlier_windows_are_removed(spark, window):
    rows, docs = corpus(spark)
    got = {r["id"]: r["unrepeated"] for r in repeats.remove_repeats(docs, window=window).collect()}
    seen = set()
    for i, text, _ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            passage = tuple(words[k:k + window])
            gone |= set(range(k, k + window)) if passage in seen else set()
            seen.add(passage)
        assert got[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_equal_texts_keep_the_smallest_id(spark):
    rows, docs = corpus(spark)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in rows}
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        same = [i for i, t in plain.items() if t == plain[r["doc_id"]]]
        assert tuple(r["copy"]) == (min(same), len(same), r["doc_id"] == min(same))


def test_fingerprints_follow_their_definition():
    words = "One two  THREE four two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint_of(b"One two  THREE four two three four") % 2**64 == expected
    assert simhash.fingerprint_of(b" \n") == 0


@pytest.mark.parametrize("crowded", [64, 1])
def test_close_fingerprints_share_a_group(spark, crowded):
    draw = random.Random(5)
    values = {0, -1}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(6):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(value - 2**64 if value >= 2**63 else value)
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.close_links(frame, 2, crowded), "a", "b").collect()}
    for a in values:
        reached, new = {a}, {a}
        while new:
            new = {v for v in values - reached if any(((v ^ u) % 2**64).bit_count() <= 2 for u in new)}
            reached |= new
        assert roots.get(a, a) == min(reached)


def test_personal_data_by_format_and_by_context(spark):
    # Made-up identifiers: each sentence introduces an address in the same words, the last one a form without a check.
    rows = [(i, f"Please write. My contact is u{i}@mail.example.com today") for i in range(12)]
    rows += [(50, "So my contact is ID-99887766 today"), (51, "The year 20240101 was long"), (52, None), (53, "+1 (555) 555-0100, 10.0.0.1")]
    got = {r["id"]: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[3]["formatted"]] == [("email", 28, 47)]
    assert [tuple(s) for s in got[50]["learned"]] == [("email", 17, 28)]
    assert got[51]["learned"] == [] and got[52]["formatted"] == []
    assert [s["kind"] for s in got[53]["formatted"]] == ["phone", "ip"]


def test_identifiers_of_several_groups_are_found_whole(spark):
    # Made-up numbers behind the words that introduce the addresses.
    numbers = ["0151 2345678", "DE89 3704 0044", "12 34 56", "GB29 NWBK 6016 1331", "030-12 34-56", "99887766"]
    rows = [(i, f"Please write. My contact is u{i}@mail.example.com today") for i in range(40)]
    rows += [(50 + i, f"So my contact is {n} today") for i, n in enumerate(numbers)]
    got = {r["id"]: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, n in enumerate(numbers):
        assert [tuple(s) for s in got[50 + i]["learned"]] == [("email", 17, 17 + len(n))]


def test_lists_sentences_and_known_data_part_groups():
    def others(text):
        return [m["identifier"] for m in pii.mentions_of(text) if m["kind"] is None]

    assert others("in 2019. 2020 was") == ["2019.", "2020"] and others("12  34") == [] and others("1 2 3") == []
    assert others(" ".join(["12", "34567"] * 10)) == ["34567"] * 10
    assert others("10.0.0.1 445566 77") == ["445566 77"]  # a made-up address, then a number


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(none, bench).count() == 0
    assert exact_dedup.mark_copies(none).count() == 0
    assert simhash.near_copies(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert pii.find_personal_data(none).count() == 0
    assert bpe.encode_documents(none).count() == 0
