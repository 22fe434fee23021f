"""Test items, quality, mixing, sharding, token records, chats and the whole pipeline, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm import decontamination, queries
from aislewise.llm.chat import final_messages, formatted, learned_text, read_turns
from aislewise.llm.decontamination import with_test_items
from aislewise.llm.mixing import mixed_documents, with_copies
from aislewise.llm.neighbour_quality import fit_votes, with_scores
from aislewise.llm.quality_rules import judged, text_measures
from aislewise.llm.sharding import write_shards
from aislewise.llm.token_records import WordTokens, file_number, read_tokens, write_token_records

from .corpus import LOWER, corpus, nothing, prose, rows


def test_items_are_found_inside_long_texts(spark):
    long = prose(7, 20_000).split()
    items = [(0, " ".join(long[9000:9040])), (1, prose(700, 40)), (2, "too few words"), (3, None), (None, " ".join(long[50:62]))]
    items.append((4, " ".join([*long[300:336], "and", "other", "words"])))
    found = with_test_items(corpus(spark), spark.createDataFrame(items, "item_id long, text string"))
    hits = {r.doc_id: {i.item_id: i.containment for i in r.test_items} for r in found.collect() if r.test_items}
    # Document 7 begins like the long one and holds the item without an id.
    assert hits.pop(7) == {None: 1.0}
    (inside,) = hits.values()
    assert set(inside) == {0, None, 4} and inside[0] == 1.0 and 0.8 <= inside[4] < 1
    assert found.count() == len(rows())


def test_items_in_several_passes_equal_brute_force(spark, monkeypatch):
    texts = {d: t or "" for d, t, *_ in rows() if d is not None and d != 6}
    items = [(d, " ".join(t.split()[5 : 25 + d])) for d, t in texts.items() if d < 12] + [(100, prose(900, 50))]
    grams = lambda t: {tuple(w[i : i + 5]) for w in [re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER))] for i in range(len(w) - 4)}
    sets = {i: grams(t) for i, t in items}
    want = {(d, i) for d, t in texts.items() for own in [grams(t)] for i, s in sets.items() if 5 * len(s & own) >= 4 * len(s)}
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_PASS", 900)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = with_test_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, i.item_id) for r in found.collect() for i in r.test_items} == want and len(want) > 12


def test_own_columns_keep_any_name(spark):
    names = ["_words", "_lines", "_windows", "_ordered", "times", "n", "of", "whole", "row", "own_1", "p"]
    docs = corpus(spark).select("*", *(F.lit(n).alias(n) for n in names))
    for made in (judged(docs), with_copies(docs.withColumn("size", F.length("text")))):
        assert made.columns[: len(docs.columns)] == docs.columns
        got = made.collect()
        assert len(got) == len(rows()) and all(r[n] == n for r in got for n in names)


def test_text_measures(spark):
    for r in text_measures(corpus(spark)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>")


def test_rules_agree_on_junk(spark):
    """Junk made up for the test: symbols after each word, table rows, or shouting."""
    junk = [lambda t: re.sub(r" ", "&&& ", t), lambda t: t.replace(" ", " | "), lambda t: t.upper().replace(" ", "!! ")]
    texts = [(i, prose(i, 90) if i % 7 else junk[i % 3](prose(i, 90))) for i in range(210)]
    got = judged(spark.createDataFrame(texts, "doc_id long, text string")).where("not base_failed").collect()
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(0, 210, 7)}


@pytest.mark.parametrize("n", [60, 3000])
def test_sources_meet_their_targets(spark, n):
    sized = spark.range(n).select(
        "id", F.when(F.col("id") % 9 > 0, F.concat(F.lit("s"), F.least(F.col("id") % 9, F.lit(4)))).alias("source"), (F.col("id") * 37 % 101).alias("size")
    )
    got = with_copies(sized)
    total = sized.agg(F.sum("size")).first()[0]
    by = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("own"))
    by = by.collect()
    assert abs(sum(r.target for r in by) - total) < 1e-6
    assert all(abs(r.taken - r.target) <= 50 and r.target <= 3 * r.own + 1e-6 for r in by)
    assert got.count() == n and got.agg(F.max("copies")).first()[0] <= 3
    assert sorted(got.collect(), key=str) == sorted(with_copies(sized.repartition(5)).collect(), key=str)


def test_shards_hold_every_row_once_in_repeatable_order(spark):
    docs = corpus(spark).withColumn("slot", F.lit("own"))
    got = write_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows())
    places = Counter(r.shard for r in got)
    assert max(places.values()) - min(places.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(4) for i in range(places[s])]
    again = {(r.shard, r.slot): r.text for r in write_shards(docs.repartition(5), 4).collect()}
    assert again == {(r.shard, r.slot): r.text for r in got}


def tokenizer_file() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def test_token_records_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    content = tokenizer_file()
    encode = lambda t: [*Tokenizer.from_str(content).encode(t or "", add_special_tokens=False).ids, 1]
    short = corpus(spark).where("coalesce(length(text), 0) < 10000")
    index = write_token_records(short, scratch_dir, content, end=1, file_bytes=5000)
    want = Counter((r.doc_id, tuple(encode(r.text))) for r in short.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in read_tokens(spark, scratch_dir, index).collect()) == want
    at = 0
    rank = lambda r: (r.start, -1 if r.doc_id is None else r.doc_id)
    found = sorted(index.collect(), key=rank)
    for r in found:
        assert r.start == at
        at += r.n_tokens
    assert [rank(r)[1] for r in found] == sorted(rank(r)[1] for r in found)
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert Counter((r.doc_id, r.ids_crc32) for r in found) == Counter((d, crc(ids)) for (d, ids), n in want.items() for _ in range(n))


def test_words_in_use_are_tokenized_once(monkeypatch):
    monkeypatch.setattr("aislewise.llm.token_records.KNOWN_WORDS", 20)
    words, asked = WordTokens(tokenizer_file()), []
    tokenizer = words.tokenizer
    words.tokenizer = SimpleNamespace(encode=lambda word, **how: asked.append(word) or tokenizer.encode(word, **how), model=tokenizer.model)
    for i in range(100):
        words.encode(f"often1 été, rare{i}".encode())
    assert asked.count("often1") == 1 and "été" not in asked
    for text in ("É ÀÉÎõü ß ÿ Ýa", "×a÷ éte cafe\u0301 é,, ª º", "É5É. l'Été's naïve...", "Ðð Þþ é.\u0301", "A, É, <|endoftext|>, É|"):
        assert [*np.frombuffer(words.encode(text.encode()), words.type)] == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_are_in_order_of_their_numbers(spark):
    names = [f"hdfs://a/part-7/records/part-{n:05d}-1f-c000.txt" for n in (2, 10001, 100000)]
    files = spark.createDataFrame([(n,) for n in names[::-1]], "file string")
    assert [r.file for r in files.orderBy(file_number()).collect()] == names


def test_chats_read_back(spark):
    """Conversations made up for the test, one of them very long."""
    said = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "<|turn|>"), (1, 2, "assistant", None), (2, 0, "user", prose(5, 20_000))]
    got = {r.conv_id: r for r in queries.chats_read_back(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    turns = {1: "user\n<|turn|>\nassistant\nb </s>\nassistant\n\n", 2: f"user\n{said[3][3]}\n"}
    assert {c: (r.n_turns, r.turns_sha256) for c, r in got.items()} == {1: (3, sha(turns[1])), 2: (1, sha(turns[2]))}
    assert {c: (r.loss_chars, r.loss_sha256) for c, r in got.items()} == {1: (6, sha("b </s>")), 2: (0, sha(""))}


def test_chat_events_fold_into_final_messages(spark):
    """Events and control strings made up for the test."""
    log = [
        (1, 0, 0, "delta", "user", "hi <|end|> </s>"), (1, 1, 1, "delta", "assistant", "bad"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, "go"), (1, 1, 4, "delta", None, "od [INST]<\\|text|>"), (1, 0, 5, "edit", None, "bye <|end|><|turn|>"),
        (2, 0, 0, None, None, None), (None, 3, 1, "delta", "assistant", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    chats = formatted(final_messages(events))
    got = chats.select("conv_id", read_turns(F.col("formatted")).alias("t"), learned_text(F.col("formatted"), F.col("loss")).alias("l")).collect()
    assert {r.conv_id: ([tuple(t) for t in r.t], r.l) for r in got} == {
        1: ([("user", "bye <|end|><|turn|>"), ("assistant", "good [INST]<\\|text|>")], "good [INST]<\\|text|>"),
        2: ([("", "")], ""),
        None: ([("assistant", "x")], "x"),
    }


def test_quality_scores_of_held_out_texts(spark, sf001):
    got = queries.quality_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    right, n = got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_scores_without_labels_or_texts(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in with_scores(corpus(spark), fit_votes(corpus(spark), none)).collect()} == {0.5}
    one = spark.createDataFrame([(1, 1), (2, 0), (2, None)], none.schema)
    assert with_scores(nothing(spark), fit_votes(corpus(spark), one)).collect() == []


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    for made in (with_test_items(nothing(spark), items), judged(nothing(spark)), mixed_documents(nothing(spark)), write_shards(nothing(spark), 8)):
        assert made.collect() == []


def test_pipeline_drops_and_keeps(spark, sf0001):
    docs = corpus(spark).withColumn("kept", F.lit("own")).withColumn("test_items", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001)
        assert after.columns[: len(docs.columns)] == docs.columns or name == "sharding"
        assert after.count() > 0
        docs = after if name != "sharding" else docs
    texts = [r.text for r in docs.collect()]
    assert None not in texts and "one" not in texts
    assert corpus_pipeline.run(spark, sf0001).count() > 100
