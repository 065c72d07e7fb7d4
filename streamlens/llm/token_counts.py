"""Token counts of whole texts, with a cache of counts by content.

The cache is a Parquet table of content digest, tokenizer digest and count.
A text that any earlier run has counted with the same tokenizer file costs a
join; only distinct texts that the cache lacks are encoded, and their counts
are appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.scratch import Scratch

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def _encoder(path: str):
    """A function from a list of texts to their token counts."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _count(path: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                yield pa.RecordBatch.from_pydict({
                    "content": part.column("content"), "tokenizer": pa.array([version] * part.num_rows, pa.string()),
                    "n_tokens": pa.array(count(part.column("text").to_pylist()), pa.int64())})
    return run


def content_digest(text: Column) -> Column:
    """SHA-256 of the normalised content.

    Null becomes empty. Nothing else is normalised, since spaces, case and
    character forms can all change how a tokenizer splits a text.
    """
    return F.unhex(F.sha2(text, 256))


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Count the tokens of each whole text: ``(id_col, n_bytes, n_tokens, over_limit)``.

    ``tokenizer_file`` is a ``.json`` of the tokenizers library or a ``.model``
    of sentencepiece, at a path that every executor has. No begin, end or other
    special tokens are added, and nothing is truncated or padded. ``cache`` is
    a folder that keeps counts between runs; without it, they last for this
    run. One row for each row of ``docs``; other columns are ignored.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", content_digest(F.col("text")))
    with Scratch(spark, "token-counts") as scratch:
        cache = cache or scratch.path("cache")
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

        def known():
            table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
            return table.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

        missing = texts.select("content", "text").join(known(), "content", "left_anti").dropDuplicates(["content"])
        missing.mapInArrow(_count(tokenizer_file, version), CACHE_SCHEMA).write.mode("append").parquet(cache)
        counted = texts.select(id_col, F.octet_length("text").cast("long").alias("n_bytes"), "content").join(known(), "content")
        return scratch.result(counted.select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
