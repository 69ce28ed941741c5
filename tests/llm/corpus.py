"""A small made-up corpus with copies, shared passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ta re mi on el su qua ño ver ich le dé 日本 ka".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def texts(seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    passage, line = sentence(rng, 40), sentence(rng, 12)
    made: list[str | None] = [sentence(rng, rng.randint(1, 120)) for _ in range(30)]
    made += [f"{sentence(rng, 9)}\n{line}\n{passage} {sentence(rng, 5)}" for _ in range(12)]
    made += [f"{passage[60:]}\t {line} \n  {line.upper()}  " for _ in range(4)]
    made += [made[3], made[3].upper(), made[5] + " ta", made[5].replace(" ", "  ", 3)]
    long = sentence(rng, 6000)
    made += [long, long + " end", "a" * 3000, "ta re " * 400, "same same same same " * 30]
    made += [None, None, "", "", " \n\t ", "\n\n", "x", "<|endoftext|> a<|endoftext|>b", "▁▁ ▁a", "a\x1cb    c", "😀 " * 20]
    return made


def documents(spark: SparkSession, made: list[str | None] | None = None) -> DataFrame:
    """Documents in mixed order, with a missing id, a repeated row and columns named like the operators' own."""
    rows = [(i * 3 - 9, text) for i, text in enumerate(texts() if made is None else made)]
    if made is None:
        rows += [(None, "no id here"), (None, None), rows[2]]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([(i, t, "de", f"src{(i or 0) % 3}", None, 1, "clash", 2, 3) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long,"
                                 " id long, text_key string, n_tokens long, hash long")


def empty(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
