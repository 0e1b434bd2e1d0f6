"""Stages of the corpus pipeline on small made-up tables."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from tallyframe.llm.bpe import default_tokenizer
from tallyframe.session import shared_dir

# Made up: a copy in other white space, a near copy, two rows without an id, and two without words.
DOCS = [(1, "one two three four"), (2, "one  two three four"), (3, "One two three four"), (None, "red green blue"),
        (None, "red green blue"), (4, None), (5, "")]


def ids(rows):
    return sorted((r["doc_id"] or 0) for r in rows.collect())


def test_one_document_of_each_group_stays_even_if_rows_repeat(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    kept = pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [0, 1, 3, 4]
    assert ids(pipeline.drop_near_copies(spark, kept, "")) == [0, 1, 4]
    assert ids(pipeline.drop_copies(spark, docs.union(docs), "")) == [0, 1, 3, 4]


def test_a_kept_id_does_not_keep_another_text(spark):
    # Made up: id 2 stands for two texts, one of which is a copy.
    docs = spark.createDataFrame([(1, "one two"), (2, "one two"), (2, "red green")], "doc_id long, text string")
    assert sorted(map(tuple, pipeline.drop_copies(spark, docs, "").collect())) == [(1, "one two"), (2, "red green")]


def test_all_stages_give_the_tokens_of_clean_documents_and_remove_their_folders(spark, tmp_path):
    # Made-up words; every fourth document is labelled toxic and holds words that no other has.
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    bad = ["zz" + "".join(draw.choices("qrstuvw", k=4)) for _ in range(4)]
    rows = [(i, " ".join(draw.choices(words, k=40) + (draw.sample(bad, 2) if i % 4 == 0 else []))) for i in range(1, 401)]
    passage = " ".join(draw.choices(words, k=12))
    clean = {i: t for i, t in rows if i % 4}
    rows += [(1001, clean[1]), (1, clean[1]), (1002, "So " + passage + " then"), (1003, None)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string"),
        "labels": spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 401)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    folders = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    got = pipeline.run(spark, str(tmp_path)).collect()
    reference = Tokenizer.from_file(default_tokenizer())
    assert sorted(r["doc_id"] for r in got) == sorted([*clean, 1003])
    for r in got:
        assert r["token_ids"] == reference.encode(clean.get(r["doc_id"]) or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(r["token_ids"])
    new = set(os.listdir(shared_dir(spark).removeprefix("file:"))) - folders
    assert sum(any(f.startswith(n.replace(" ", "-") + "-") for n, _ in pipeline.STAGES) for f in new) == 1


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for stage in (pipeline.drop_copies, pipeline.drop_near_copies):
        assert stage(spark, docs, "").count() == 0
