"""Learned operators by held-out accuracy, and pages and pairs on rows made up for the test."""

import os

from pyspark.sql import functions as F

from tallyframe.llm import language, preference, toxicity, url_filter


def test_languages_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = language.document_languages(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/documents.parquet").where("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",)], "text string")
    assert {tuple(r["language"]) for r in language.identify_languages(odd, None).collect()} == {("und", 0.0)}


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    found = toxicity.toxicity_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right, alarms = found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")),
                              F.avg(((F.col("predicted") == 1) & (F.col("toxic") == 0)).cast("int"))).first()
    assert right > 0.97 and alarms < 0.01


def test_length_alone_makes_no_text_toxic(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.learn_toxicity(docs, labels)
    known = docs.join(labels, "doc_id").where("text is not null").orderBy("doc_id")
    clean = " ".join(r["text"] for r in known.where("toxic = 0").select("text").collect())
    toxic = next(r["text"] for r in toxicity.score_toxicity(known.where("toxic = 1"), model).collect() if r["toxicity"] > 0.999)
    assert len(clean) > 5_000_000
    rows = spark.createDataFrame([(0, clean), (1, clean[:1_000_000] + " " + toxic + " " + clean[:1_000_000])], "id int, text string")
    got = {r["id"]: r["toxicity"] for r in toxicity.score_toxicity(rows, model).collect()}
    assert got[0] < 0.1 and got[1] > 0.5


def test_pages_follow_rules_and_then_their_template(spark):
    urls = ["https://A.Example.NET/en/1", "http://x.net/en/1", "http://example.com/de/3", "http://b.example.com/fr/3",
            "http://w.org/fr/", "notexample.net", None, "http://net", "http://y.net?a=/"]
    got = {r["page"]["url"]: tuple(r)[1:] for r in url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got["https://A.Example.NET/en/1"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got["http://x.net/en/1"] == ("x.net", "/en/1", "net/", "block")
    assert got["http://example.com/de/3"][2:] == ("example.com/de/", "block")
    assert got["http://w.org/fr/"][2:] == ("org/fr/", "allow")
    assert got[None] == ("", "", None, "allow") and got["http://y.net?a=/"] == ("y.net", "", None, "allow")


def test_templates_with_mostly_blocked_examples_are_rejected(spark):
    counts = spark.createDataFrame(
        [("h", ["ads", "*"], 40, 30, 0), ("h", ["news", "*"], 60, 0, 50), ("h", ["new", "*"], 9, 0, 0)],
        "host string, template array<string>, n long, bad long, good long")
    assert [tuple(r) for r in url_filter.judge_templates(counts).where("size(template) = 2").collect()] == [("h", ["ads", "*"])]


def test_rare_words_meet_under_a_wildcard(spark):
    rows = [("h", ["ads", f"w{i}", "x"], 1, 1, 0) for i in range(200)] + [("h", ["wiki", f"w{i}", "x"], 1, 0, 1) for i in range(200)]
    rows += [("h", ["ads", "new", "x"], 1, 0, 0), ("other", ["ads", "new", "x"], 1, 0, 0), ("h", [], 3, 0, 0)]
    counts = spark.createDataFrame(rows, "host string, template array<string>, n long, bad long, good long")
    rejected = {(r[0], *r[1]) for r in url_filter.judge_templates(counts).collect()}
    assert rejected == {("h", "ads", f"w{i}", "x") for i in range(200)} | {("h", "ads", "new", "x")}
    assert url_filter.filter_urls(spark.createDataFrame([], "url string, host string")).count() == 0


def test_pairs_share_their_prompt(spark):
    # Made-up conversations: they part at the second answer, one is equal on both sides, one has no partner.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes?"), (1, 2, "user", None), (1, 3, "assistant", "Good"),
              (2, 0, "user", "Same"), (3, 0, "user", "Alone"), (None, 0, "user", "lost")]
    rejected = [*chosen[:3], (1, 3, "assistant", "Bad"), (1, 4, "user", "Hm"), chosen[4]]
    got = {r["conv_id"]: r for r in preference.preference_pairs(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["prompt"] == "<|user|>\nHi\n<|assistant|>\nYes?\n<|user|>\n\n" and got[1]["prompt_turns"] == 3
    for side, text in (("chosen", "Good"), ("rejected", "Bad")):
        assert [got[1][side][a:b] for a, b in got[1][f"{side}_learned"]] == [text]
    assert got[2]["chosen"] == got[2]["rejected"] == ""
