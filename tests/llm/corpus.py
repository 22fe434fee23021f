"""A small corpus made up for the tests: invented words, with copies, shared lines, odd and missing values."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice(["ka", "lo", "mi", "ré", "tun", "sa", "vel", "O"]) for _ in range(pick.randint(1, 4)))
    return "".join(word() + pick.choice([*(10 * " "), ". ", ",\n"]) for _ in range(words))


def rows() -> list[tuple]:
    line = "A line of more than forty characters, which is in many documents"
    passage = prose(99, 80)
    texts = [prose(i, 60 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[3], texts[3].upper(), texts[4].replace("ka", "KA", 1), texts[5] + " one more"]
    texts += [f"{prose(40 + i, 70)}\n{line if i % 2 else line.upper()} \n{prose(60 + i, 9)}" for i in range(7)]
    texts += [prose(80 + i, 30) + passage + prose(90 + i, 30) for i in range(3)]
    texts += ["", None, "  \n\t ", "one", "two words", "one", "ha " * 400, prose(7, 20_000), "<|endoftext|> it's 12,5 \x1c  é!"]
    out = [(i, t, "en", f"s{i % 5}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    # A repeated row, an id used twice, and rows without an id.
    return [*out, out[2], (6, prose(300, 66), None, "s1", None), (None, prose(301, 70), "de", "s2", 1), (None, texts[8], None, None, None)]


def corpus(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def nothing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
