"""One query for each operator, over a folder's whole ``documents``, ``benchmark``, ``labels`` or ``conversations``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.chat import final_messages, formatted, learned_text, read_turns
from aislewise.llm.decontamination import with_test_items
from aislewise.llm.digests import fingerprint_drift
from aislewise.llm.line_dedup import without_repeated_lines
from aislewise.llm.mixing import with_copies, word_count
from aislewise.llm.near_duplicates import near_duplicate_groups
from aislewise.llm.neighbour_quality import fit_votes, with_scores
from aislewise.llm.quality_rules import judged
from aislewise.llm.sharding import write_shards
from aislewise.llm.substring_dedup import without_repeated_strings
from aislewise.llm.target_sampling import importance_ranks
from aislewise.llm.token_records import write_token_records
from aislewise.llm.whitening import whitened
from aislewise.sources.raw import new_work_dir, raw_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(root, name))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicate_groups(_table(spark, root, "documents"), width=4)


def test_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document contains, with the share of the item's five-word shingles found there."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = with_test_items(documents, _table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("test_items").alias("found")).select("doc_id", "found.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document's text and whether the rules' votes, weighed by their reliability, keep it."""
    verdicts = judged(_table(spark, root, "documents").select("doc_id", "text"), text=False)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, "quality")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the whole corpus takes, for sources weighing 5, 2, 1 in turn."""
    sized = _table(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sized).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order in 8 shards, whose row counts differ by one at most, as read back from the files."""
    text = F.coalesce("text", F.lit(""))
    return write_shards(_table(spark, root, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once lines that five or more documents hold stand in one of them only."""
    cut = without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The index of all documents' token records, as read back from the files.

    ``tokenizers`` is the folder of tokenizer files and defaults to the environment's TOKENIZER_DIR.
    """
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    documents = _table(spark, root, "documents")
    index = write_token_records(documents, new_work_dir(spark, "token-records"), tokenizer, end=1)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every stored conversation rendered and read back (see ``chats_read_back``)."""
    return chats_read_back(_table(spark, root, "conversations"))


def chats_read_back(conversations: DataFrame) -> DataFrame:
    """Conversations rebuilt from events, rendered, and read back from the rendered text and its loss mask.

    ``conversations`` has final rows (``conv_id``, ``turn``, ``role``, ``text``), each taken as one event of a message of its own.
    """
    rows = conversations.withColumn("message", F.struct("turn", F.monotonically_increasing_id()))
    events = rows.select("conv_id", "message", F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text")
    messages = final_messages(events).withColumn("message", F.col("message.turn"))
    chats = formatted(messages).select("*", read_turns(F.col("formatted")).alias("turns"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = learned_text(F.col("formatted"), F.col("loss"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(said, "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the strings of 200 bytes that stand anywhere else too."""
    cut = without_repeated_strings(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is of good quality, learned from two thirds of the labelled documents."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    votes = fit_votes(documents, _table(spark, root, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return with_scores(documents, votes).select("doc_id", held_out.alias("held_out"), "score", predicted)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight as training data for the benchmark's kind of text, and the rank of the 5% drawn by it."""
    return importance_ranks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every usable embedding."""
    return whitened(_table(spark, root, "embeddings"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to those of a half replaced text and of the next document."""
    found = fingerprint_drift(_table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
