"""Exact duplicates of texts, kept up to date by a stream with lasting state.

Documents arrive as Parquet files in a folder. Two streams pick up the files
that no earlier run has seen:

1. the first notes each document's digest, id and content locator (its file
   and row) in a narrow table;
2. the second keeps one state entry for each digest, for ever: the entry's
   best document, its locator, and how many documents share the digest. The
   state is on disk (RocksDB) and saved in the run folder.

Equal digests are only a hint. Every document that hits a digest is compared
byte by byte with the text that the state's locator names; where texts differ,
they are grouped by the full text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.prefilter import likely_in, without
from streamlens.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# State on disk, closed after each batch: the stream ends once it has caught up,
# and open stores would hold megabytes of disk for each partition until then.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def plain(text: Column) -> Column:
    """The text with A to Z lower-cased and null as empty.

    ``lower`` is far faster than ``translate``, but it also changes letters
    beyond A to Z, so it serves the texts that have only ASCII characters.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    """The default digest: 32 bytes of SHA-256."""
    return F.unhex(F.sha2(text, 256))


def _files(path: str) -> str:
    """``path`` as a glob that only matches itself: streams take a folder or a glob, not a file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _locator() -> list[Column]:
    return [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def _run(stream: DataFrame, sink: str, mode: str, checkpoint: str, path: str | None = None) -> None:
    writer = stream.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(path).awaitTermination()


def _marked(documents: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document's id, content locator and digest."""
    return documents.select(F.col(id_col).alias("id"), *_locator(), digest(plain(F.col(text_col))).alias("digest"))


def retain(digests: DataFrame, path: str, run_folder: str) -> DataFrame:
    """Update the state with the digest files under ``path`` that it has not seen.

    Returns the whole state: ``(digest, keep: struct<id, file, row>, n)``.
    """
    spark = digests.sparkSession
    stream = (spark.readStream.schema(digests.schema).parquet(path).groupBy("digest")
              .agg(F.max(F.struct("id", "file", "row")).alias("keep"), F.count("*").alias("n")))
    before = {key: spark.conf.get(key) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        _run(stream, "noop", "update", f"{run_folder}/state")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    entries = spark.read.format("statestore").load(f"{run_folder}/state")
    return entries.select("key.digest", F.col("value.max").alias("keep"), F.col("value.count").alias("n"))


def _judge(scratch: Scratch, documents: DataFrame, text_col: str, digests: DataFrame, state: DataFrame) -> DataFrame:
    """Compare every hit with the text that the state names, and settle who stays."""
    state = scratch.keep(state, "entries")
    place = ["file", "row"]
    first = (F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))
    hits = scratch.keep(digests.join(state.where("n > 1"), "digest").select(*place, "id", "digest", first.alias("first")), "places")
    content = likely_in(documents.select(F.col(text_col).alias("text"), *_locator()), hits, place)
    texts = scratch.keep(content.join(hits, place).withColumn("text", plain(F.col("text"))), "hits")
    firsts = texts.where("first").select("digest", F.col("text").alias("first_text"))
    differ = scratch.keep(texts.where("NOT first").join(firsts, "digest").where("text != first_text")
                          .select("id", *place, "digest", "text"), "differ")
    apart = differ.groupBy("digest", "text").agg(F.max(F.struct("id", *place)).alias("own_keep"), F.count("*").alias("own_n"))
    moved = differ.join(apart, ["digest", "text"]).select(*place, "own_keep", "own_n")
    fewer = differ.groupBy("digest").agg(F.count("*").alias("lost"))
    judged = digests.join(state, "digest").join(fewer, "digest", "left").join(moved, place, "left")
    keep = F.coalesce("own_keep", "keep")
    return scratch.result(judged.select(
        "id", keep["id"].alias("keep_id"), F.coalesce("own_n", F.col("n") - F.coalesce("lost", F.lit(0))).alias("group_size"),
        ((keep["file"] == F.col("file")) & (keep["row"] == F.col("row"))).alias("kept"), "digest", *place))


def exact_duplicates(spark: SparkSession, path: str, run_folder: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the documents under ``path`` whose texts are equal but for the case of A to Z.

    Returns one row for each document: ``(id_col, keep_id, group_size, kept,
    digest)``. Of equal texts the row with the largest id stays; between rows
    that repeat an id, their place in the files decides, so exactly one row of
    each group stays. Null texts count as empty; a null id ranks lowest. Other
    columns are ignored, whatever their names.

    With a ``run_folder``, a later call only digests the texts of new files,
    and results cover all files so far.
    """
    with Scratch(spark, "exact-text") as scratch:
        run_folder = run_folder or scratch.path("run")
        table = spark.read.parquet(path)
        # A file can arrive with a time far older than that of the newest one.
        arriving = spark.readStream.schema(table.select(id_col, text_col).schema).option("maxFileAge", "36500d").parquet(_files(path))
        marked = _marked(arriving, id_col, text_col, digest)
        _run(marked, "parquet", "append", f"{run_folder}/digest-progress", f"{run_folder}/digests")
        digests = spark.read.schema(marked.schema).parquet(f"{run_folder}/digests")
        state = retain(digests, f"{run_folder}/digests", run_folder)
        return _judge(scratch, table, text_col, digests, state).withColumnRenamed("id", id_col).drop("file", "row")


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, as in :func:`exact_duplicates`.

    A table read from files has content locators; any other is landed as files
    first.
    """
    with Scratch(docs.sparkSession, "first-copies") as scratch:
        try:
            docs.select(*_locator())
            landed = docs
        except AnalysisException:
            landed = scratch.keep(docs, "landed")
        digests = scratch.keep(_marked(landed, id_col, text_col, sha256), "digests")
        judged = _judge(scratch, landed, text_col, digests, retain(digests, scratch.path("digests"), scratch.path("run")))
        document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
        rest = without(landed.select(document, *_locator()), judged.where("NOT kept").select("file", "row"), ["file", "row"])
        return rest.select("document.*") if landed is docs else scratch.result(rest.select("document.*"))
