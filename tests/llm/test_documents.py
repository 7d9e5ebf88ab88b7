"""Operators on documents, compared with brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrubline.llm import (
    decontaminate, jaccard_join, license_scan, packing, quality_classifier, quality_rules, sharding,
)

WORDS = "river stone garden window letter market bridge summer winter yellow silver copper engine ticket".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, n int, cls string"


def _prose(rng: random.Random, n: int, prefix: str = "") -> str:
    return " ".join(prefix + rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def _documents(spark, texts):
    """Made-up documents; the last columns only have names that operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in texts], DOCS)


#: Made-up odd rows: no text, blank text, a short text, other alphabets, a repeated row, rows without an id.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "One"), (904, "one"), (905, "žluťoučký kůň 中文 текст"), (906, "twice is twice"),
       (906, "twice is twice"), (None, "no id at all"), (None, None)]


def _varied_copies(seed: int):
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = _prose(rng, rng.choice([4, 30, 120, 400])).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def _components(rows, width, percent):
    sets = []
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        runs = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        sets.append((i, runs))
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and label[i] < label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[j] = label[i]
                    changed = True
    return Counter((i, len(s), label[i]) for i, s in sets)


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 3, 90), (2, 5, 80)])
def test_near_duplicates_equal_all_pairs(spark, seed, width, percent):
    rows = _varied_copies(seed) + [r for r in ODD if r[0] is not None]
    found = jaccard_join.near_duplicates(_documents(spark, rows), width, percent).collect()
    assert Counter(map(tuple, found)) == _components(rows, width, percent)


def test_near_duplicates_without_ids_or_rows(spark):
    found = jaccard_join.near_duplicates(_documents(spark, [(5, "a b c d e f"), (None, "a b c d e f"), (None, "other")]))
    assert Counter(r["component_id"] for r in found.collect()) == {5: 2, None: 1}
    assert jaccard_join.near_duplicates(_documents(spark, [])).count() == 0


def test_drop_near_duplicates_keeps_one_of_each_group(spark):
    docs = _documents(spark, [(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "quite another text than that"), *ODD])
    kept = jaccard_join.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[1] == ids[3] == ids[906] == ids[900] == 1
    assert 2 not in ids and 904 not in ids


def test_drop_near_duplicates_judges_each_text_of_an_id(spark):
    """Made-up rows: an id with a copy and a text of its own, and copies without an id."""
    rows = [(1, "a b c d e f g"), (2, "A b c d e f g"), (2, "only this row has these words"), (None, "a b c d e f G"),
            (None, "h i j k l m n"), (None, "H i j k l m n")]
    kept = [(r["doc_id"], r["text"].lower()) for r in jaccard_join.drop_near_duplicates(spark, _documents(spark, rows), "").collect()]
    assert Counter(kept) == Counter([(1, "a b c d e f g"), (2, "only this row has these words"), (None, "h i j k l m n")])


def test_drop_near_duplicates_leaves_rows_that_come_once_in_place(spark):
    docs = _documents(spark, [(i, f"text {i} has words of its own {i}") for i in range(20)]).repartition(4, F.col("doc_id") % 7)
    kept = jaccard_join.drop_near_duplicates(spark, docs, "")
    places = [sorted(tuple(r) for r in df.select("doc_id", F.spark_partition_id()).collect()) for df in (docs, kept)]
    assert places[0] == places[1] and len({place for _, place in places[0]}) > 1


def _labelled_prose(spark, n):
    """Made up: good texts use one vocabulary, bad ones another."""
    rng = random.Random(3)
    texts = [(i, _prose(rng, 60, "" if i % 2 else "zx")) for i in range(n)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i, _ in texts], "doc_id bigint, quality int, toxic int")
    return _documents(spark, texts + ODD), labels


def test_classifier_tells_texts_it_has_not_seen(spark):
    docs, labels = _labelled_prose(spark, 400)
    model = quality_classifier.fit_quality(docs, labels.where("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in docs.select(
        "doc_id", quality_classifier.quality_score(model, F.col("text")).alias("score")
    ).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400)]) >= 0.95
    assert scores[900] == scores[901] == pytest.approx(0.5)


def test_classifier_without_labels_scores_one_half(spark):
    docs, labels = _labelled_prose(spark, 4)
    model = quality_classifier.fit_quality(docs, labels.where("false"))
    scores = docs.select(quality_classifier.quality_score(model, F.col("text")).alias("s")).collect()
    assert [r["s"] for r in scores] == pytest.approx([0.5] * docs.count())


def test_shards_fit_their_limit_and_hold_every_row(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randrange(200)) for i in range(300)] + [(7, "y" * 100)] * 60 + [(300, "z" * 5000)] + ODD
    found = sharding.assign_shards(_documents(spark, rows), 2000).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in rows)
    shards = {}
    for r in found:
        shards.setdefault(r["shard"], []).append(r)
    for name, members in shards.items():
        assert {m["shard_bytes"] for m in members} == {sum(m["n_bytes"] for m in members)}
        assert members[0]["shard_bytes"] <= 2000 or sum(m["n_bytes"] > 0 for m in members) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
    assert sharding.assign_shards(_documents(spark, [])).count() == 0


def test_license_phrases_and_notices(spark):
    rng = random.Random(5)
    parts = ["MIT License", "apache  license", "General-Public License", "license", "general", "mit"]
    rows = [(i, " ".join(rng.choice(parts + WORDS) for _ in range(rng.randrange(1, 40)))) for i in range(60)]
    rows += [r for r in ODD[:7]]
    rows.append((800, "Redistribution and use in source and also binary forms, with or without modification, are permitted"))
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(_documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = sorted(
            (at, label) for label, phrase in license_scan.PHRASES for at in range(len(words))
            if words[at:at + len(phrase.split())] == phrase.split()
        )
        want = (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                ",".join(sorted({label for _, label in places})))
        assert tuple(found[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want
    assert found[800]["labels"] == "bsd"
    assert found[800]["score"] < 1


def test_repeated_rows_are_scanned_as_one_text(spark):
    """Made-up texts, each stored twice: a phrase, part of a phrase and less than half of a notice."""
    texts = [(1, "under the MIT License here"), (2, "the general public may enter"), (3, "permission is hereby granted free of charge to all")]
    once = license_scan.scan_licenses(_documents(spark, texts)).collect()
    twice = license_scan.scan_licenses(_documents(spark, texts * 2)).collect()
    assert sorted(twice) == sorted(once)
    assert {r["doc_id"]: (r["n_base"], r["base_labels"], r["labels"]) for r in twice} == {1: (1, "mit", "mit"), 2: (0, "", ""), 3: (0, "", "")}


def _likeness(passage, notice):
    """Edit distance between two lists, turned into a share of the second one."""
    row = list(range(len(notice) + 1))
    for i, a in enumerate(passage, 1):
        row, before = [i], row
        for j, b in enumerate(notice, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return 1 - row[-1] / len(notice)


def test_notices_count_only_where_a_passage_holds_them(spark):
    """Made-up texts: notices with words changed, added, left out, shuffled or repeated in part, between other words."""
    rng = random.Random(11)
    known = [(label, text.split()) for label, text in license_scan.PHRASES + license_scan.NOTICES + license_scan.TEXTS]
    rows = [(1000, "cc by " * 6), (1001, "licensed under cc by sa 4 0 4 0"), (1002, "to the following " * 30000), (1003, "of the terms " * 200)]
    for i in range(150):
        words = list(rng.choice(known)[1])
        for _ in range(rng.randrange(0, 2 + len(words) // 12)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = rng.choice([[], ["other"], ["two", "more"]])
        if i % 10 == 0:
            rng.shuffle(words)
        rows.append((i, " ".join([*rng.choices(WORDS, k=rng.randrange(9)), *words, *rng.choices(WORDS, k=rng.randrange(9))])))
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(_documents(spark, rows)).collect()}
    assert found[1000]["labels"] == found[1002]["labels"] == found[1003]["labels"] == ""
    assert found[1001]["labels"] == "cc-by-sa"
    for i, text in rows[4:]:
        words = text.split()
        pairs = list(zip(words, words[1:]))
        least, most = set(), set()  # labels of the passage between all pairs found, and of any part of it
        for number, (label, notice) in enumerate(known):
            if number < len(license_scan.PHRASES):
                held = part_held = any(words[at:at + len(notice)] == notice for at in range(len(words)))
            else:
                wanted = list(zip(notice, notice[1:]))
                at = [k for k, pair in enumerate(pairs) if pair in wanted]
                if len(at) < license_scan.COVERAGE * len(wanted):
                    continue
                held = _likeness(pairs[at[0]:at[-1] + 1], wanted) >= license_scan.COVERAGE
                part_held = held or any(
                    _likeness(pairs[first:last + 1], wanted) >= license_scan.COVERAGE
                    for first in at[:12] for last in at[-12:]
                )
            least |= {label} if held else set()
            most |= {label} if part_held else set()
        assert least <= set(filter(None, found[i]["labels"].split(","))) <= most, text


def test_no_documents_to_scan(spark):
    assert license_scan.scan_licenses(_documents(spark, [])).count() == 0


def test_packing_gives_every_token_back_once(spark):
    path = packing.tokenizer_path()
    rng = random.Random(6)
    rows = [(i, _prose(rng, rng.choice([3, 50, 900, 4000]))) for i in range(40)] + [r for r in ODD[:7]]
    pieces = packing.pack_documents(_documents(spark, rows), path).toPandas()
    encode = Tokenizer.from_file(path).encode
    for i, text in rows:
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        ids = [*encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [x for piece in own["ids"] for x in piece] == ids
        assert list(own["start"]) == [0, *np.cumsum(own["length"])[:-1]]
        assert set(own["doc_tokens"]) == {len(ids)}
        assert [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own["ids"]] == list(own["ids_crc32"])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= packing.WINDOW
    assert packing.pack_documents(_documents(spark, []), path).count() == 0


def test_packing_brings_similar_documents_together_from_anywhere(spark, monkeypatch):
    """Made-up pairs of similar texts; the two of a pair are stored far apart, and an index holds a few pairs only."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    rng = random.Random(9)
    firsts, seconds = [], []
    for i in range(40):
        own = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(12)]
        for half, number in ((firsts, i), (seconds, 100 + i)):
            half.append((number, " ".join(rng.choice(own) for _ in range(400))))
    rows = [(i, t, "en", 1, "x") for i, t in firsts + seconds[::-1]]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), DOCS)
    pieces = packing.pack_documents(docs, packing.tokenizer_path(), with_ids=False).toPandas()
    sequences = pieces.groupby("doc_id")["sequence_id"].agg(set)
    assert sum(bool(sequences[i] & sequences[100 + i]) for i in range(40)) >= 30


def test_packing_sorts_a_sample_to_cut_all_documents_into_even_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    docs = _documents(spark, [(i, f"word{i % 7} " * 100) for i in range(1_000)])
    pieces = packing.pack_documents(docs, packing.tokenizer_path(), with_ids=False)
    # Partitioning by range would read and rank the tokens of every document once more.
    assert "rangepartitioning" not in pieces._jdf.queryExecution().executedPlan().toString()
    found = pieces.toPandas()
    assert found.loc[found["start"] == 0, "doc_id"].is_unique
    sizes = found.groupby(found["sequence_id"] // (1 << 33))["length"].sum()
    assert len(sizes) >= found["length"].sum() // 20_000 and sizes.max() < 40_000


def test_packing_searches_with_all_telling_tokens():
    """One document shares the heaviest token with the first, the other a hundred lighter ones."""
    rarity = np.ones(400, np.float32)
    rarity[0] = 5
    docs = [np.arange(150), np.array([0, *range(200, 349)]), np.array([*range(50, 150), *range(350, 400)])]
    index = packing.LexicalIndex(docs, packing.Collection(rarity, 150.0))
    assert list(index.neighbours(0, np.array([True, False, False]), 9)) == [2, 1]


def test_leaks_are_found_in_any_order(spark):
    rng = random.Random(7)
    item = _prose(rng, 40).split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, _prose(rng, 30)), (3, "too short"), (4, None)], "item_id bigint, text string")
    clean = _prose(rng, 200)
    rows = [
        (1, f"{clean} {' '.join(item)}"), (2, f"{' '.join(item[20:]).upper()}, {clean} {' '.join(item[:20])}"),
        (3, clean), (4, f"{clean} {' '.join(item[:15])}"), *ODD,
    ]
    docs = _documents(spark, rows)
    found = {(r["doc_id"], r["item_id"]): (r["coverage"], r["n_tiles"]) for r in decontaminate.leaked_items(docs, items).collect()}
    assert found == {(1, 1): (1.0, 1), (2, 1): (1.0, 2)}


def test_text_statistics_equal_a_plain_count(spark):
    rng = random.Random(8)
    tokens = ["a", "b", "c", "#x", "<y>", "\n", "\n", "a b c", " "]
    rows = [(i, " ".join(rng.choice(tokens) for _ in range(rng.randrange(0, 60)))) for i in range(150)] + ODD[:7]
    found = quality_rules.with_text_statistics(_documents(spark, rows), ["doc_id"]).collect()
    assert len(found) == len(rows)
    want = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for d in range(3)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in found}
    assert got == want


def test_cutoffs_need_proof(spark):
    """Made up: in one language bad texts are full of symbols; in the other there are too few labels to prove it."""
    columns = "lang string, quality int, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    many = [("en", q, 100, 500, 0 if q else 400, 0, 0) for q in (0, 1) for _ in range(1500)]
    few = [("fr", q, 100, 500, 0 if q else 400, 0, 0) for q in (0, 1) for _ in range(20)]
    measured = spark.createDataFrame(many + few, columns)
    judged = quality_rules.apply_rules(measured, quality_rules.certified_cutoffs(measured)).groupBy("lang", "quality").agg(
        F.avg(F.col("rejected").cast("int")).alias("share")
    ).collect()
    assert {(r["lang"], r["quality"]): r["share"] for r in judged} == {("en", 0): 1, ("en", 1): 0, ("fr", 0): 0, ("fr", 1): 0}


def test_languages_with_few_of_all_labels_get_cutoffs(spark):
    """Made up: one language has over a thousand times the labels of the other, which has enough for a proof."""
    lang = F.when(F.col("id") < 1400, "fr").otherwise("en").alias("lang")
    quality = (F.col("id") % 2).alias("quality")
    measured = spark.range(1_500_000).select(
        lang, quality, F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"),
        F.when(quality == 0, 400).otherwise(0).alias("n_symbols"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"),
    )
    found = {r["stratum"]: r["symbols_from"] for r in quality_rules.certified_cutoffs(measured).collect()}
    assert found["en"] and found["fr"]


def test_repetitive_documents_are_dropped_without_proof(spark, tmp_path):
    """Made-up texts and too few labels for a cutoff; a short text may repeat itself."""
    rng = random.Random(10)
    docs = _documents(spark, [(1, "buy it now " * 30), (2, _prose(rng, 90)), (3, "la la la la la la"), *ODD])
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, quality int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    kept = quality_rules.drop_rejected_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([2, 3, *(i for i, _ in ODD)])


def test_pipeline_over_small_tables(spark, tmp_path):
    import corpus_pipeline

    docs, labels = _labelled_prose(spark, 300)
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels.write.parquet(os.path.join(tmp_path, "labels.parquet"))
    item = " ".join(docs.where("doc_id = 11").first()["text"].split()[:40])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = set(range(1, 300, 2)) - {11}
    assert 11 not in ids
    assert len(ids & good) >= 0.95 * len(good)
    assert len(ids & set(range(0, 300, 2))) <= 10


def test_empty_texts_are_packed_without_a_search():
    packer = packing.Packer(0, False, packing.Collection(np.zeros(3, np.float32), 1.0))
    ids = np.array([packing.END_ID], np.uint32)
    packer.pack(list(range(100_000)), [ids] * 100_000)
    rows = packer.take().to_pylist()
    assert len(rows) == 100_000
    assert all(r["sequence_id"] * packing.WINDOW + r["offset"] == i for i, r in enumerate(rows))


def test_only_shards_that_are_too_large_are_split(spark):
    docs = _documents(spark, [(0, "x" * 9000)] + [(i, "y" * 10) for i in range(1, 31)])
    shards = {r["shard"]: r["shard_bytes"] for r in sharding.assign_shards(docs, 1000).collect()}
    # Each split leaves a half without the long text, which fits and isn't split again.
    deepest = max(map(len, shards))
    assert len(shards) <= deepest + 1
    assert sum(shards.values()) == 9300 and sorted(shards.values())[-2] <= 1000


def test_written_shards_hold_every_row(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (None, None)] + [(i, "word " * i) for i in range(2, 60)]
    path = os.path.join(spark.sparkContext.getCheckpointDir(), f"shards-{random.random()}")
    docs = _documents(spark, rows)
    sharding.write_shards(docs, path, 500)
    found = spark.read.parquet(path)
    assert Counter(map(tuple, found.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert found.select("shard").distinct().count() > 10


def test_stages_keep_columns_that_operators_use_themselves(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = docs.selectExpr("*", "1 key", "'q' quality", "2 row", "3 label", "4 n", "5 cls", "6 component_id")
    for stage in (quality_classifier.keep_good_documents, quality_rules.drop_rejected_documents, jaccard_join.drop_near_duplicates,
                  decontaminate.drop_leaking_documents):
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert packing.pack_corpus(spark, docs, sf0001).count() > 0
