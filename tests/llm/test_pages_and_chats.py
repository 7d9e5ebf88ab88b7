"""Operators on web pages and conversations: round trips and rules on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scrubline.llm import chat_format, url_filter, warc


def test_archived_pages_read_back_exactly(spark, tmp_path):
    rows = [(1, "http://a/1", "<p>same\r\n\r\n</p>"), (2, "http://a/2", "<p>same\r\n\r\n</p>"), (3, None, None), (4, "http://ü/\r\nX: y", "žluť 中文 " * 5000),
            (5, "http://a/5", ""), (1, "http://a/1", "<p>same\r\n\r\n</p>"), (None, "http://a/6", "alone")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id bigint, url string, html string, offset int")
    index = warc.write_archives(pages, f"file://{tmp_path}/archive")
    found = warc.read_records(index).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found) == [
        (0, "response", None), (1, "response", None), (1, "response", None), (2, "revisit", 1),
        (3, "response", None), (4, "response", None), (5, "revisit", 3),
    ]
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in found:
        assert r["payload_digest"] == warc.payload_digest(html[r["page_id"]])
        assert r["payload_bytes"] == len(html[r["page_id"]])
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == html[r["page_id"]]
    some = warc.read_records(index.where("url = 'http://a/1'")).collect()
    assert [r["page_id"] for r in some] == [1, 1]


def test_many_records_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    index = warc.write_archives(pages, f"file://{tmp_path}/archive")
    monkeypatch.setattr(warc, "TASK_BYTES", index.agg(F.sum("length")).first()[0] // 5)
    found = warc.read_records(index)
    assert found.select(F.spark_partition_id().alias("task")).distinct().count() >= 4
    assert found.select("page_id").distinct().count() == 400


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_records(warc.write_archives(pages, f"file://{tmp_path}/archive")).count() == 0


def test_list_rules_and_mined_rules(spark):
    labelled = [(f"http://site{i}.net/{'casino' if i % 2 else 'news'}/{i}", i % 2 == 1) for i in range(200)]
    urls = {
        1: "http://Example.ORG/es/x?q#f", 2: "http://sub.example.org/en/17", 3: "https://other.org", 4: "http://notexample.org/es/",
        5: "http://new.net/casino/7", 6: "http://new.net/news/7", 7: None, 8: "no address", 9: "http://a.com/de/1", 10: "ftp://a.com/fr/", 11: "",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in [*urls.items(), (5, urls[5])]], "page_id bigint, url string, parts string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(labelled, "url string, unwanted boolean")).collect()
    assert len(found) == len(urls) + 1
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert got == {
        1: ("example.org", "/es/x", "example.org/es/", "block"), 2: ("sub.example.org", "/en/17", "example.org/en/1", "block"),
        3: ("other.org", "", None, "allow"), 4: ("notexample.org", "/es/", "org/", "allow"),
        5: ("new.net", "/casino/7", None, "block"), 6: ("new.net", "/news/7", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("a.com", "/de/1", "com/de/", "block"), 10: ("a.com", "/fr/", "com/fr/", "allow"), 11: ("", "", None, "allow"),
    }


def test_chats_read_back_and_every_reply_is_trained_once(spark):
    """Made up: turns say what chat templates take for their own marks."""
    rng = random.Random(9)
    marks = ["</s>", "[TURN]", "[TEXT]", "\\", "[/INST]", "<", "[", "s>", "hi", "\n", "é", "<\\/s>", ""]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 7)):
            text = "".join(rng.choice(marks) for _ in range(rng.randrange(0, 12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "sys[TEXT]tem"]), text, 0))
    rows += [(70, 0, None, None, 0), (71, 0, "assistant", None, 0), (None, 0, "user", "no id", 0)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, example int")
    examples = chat_format.reply_examples(turns).select("*", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.unescape(
        F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))
    ).alias("loss")).collect()
    for conv in {r[0] for r in rows}:
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        own = sorted((e for e in examples if e["conv_id"] == conv), key=lambda e: e["example"])
        assert [e["loss"] for e in own if said[e["example"]][0] == "assistant"] == [t for role, t in said if role == "assistant"]
        assert [tuple(t) for t in own[-1]["turns"]] == said
        for e in own:
            assert [tuple(t) for t in e["turns"]] == said[:e["example"] + 1]
            assert e["loss_length"] == 0 or said[e["example"]][0] == "assistant"
    assert chat_format.conversation_digests(turns.where("false")).count() == 0
