"""Token counts: how long each document is for a model."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.chunks import TokenCounter


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, n_bytes, n_tokens, over_limit` for each row of `docs`.

    Counts are those of the tokenizer file without added begin or end tokens.
    Texts are cut before white space that follows solid text, where no token
    can reach across; each distinct piece is encoded once per worker, in
    batches of equal bytes, and only lengths leave the encoder. A missing or
    empty text has 0 tokens. Every row is counted by itself: repeated rows and
    missing ids stay as they are. No row is shuffled.
    """
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        counter = TokenCounter.of(definition.value)
        for batch in batches:
            totals = counter.count(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
