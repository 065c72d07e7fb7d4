"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept and returns those
that go on, with the columns of the documents table; the last one returns the
packed sequences. Results are written between stages; a run that stopped goes on
at the stage that did not finish when it is given the same run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.catalog import table_path
from streamlens.llm import language
from streamlens.llm.exact_text import keep_first_copies
from streamlens.llm.mixing import mix_sources
from streamlens.llm.near_text import near_duplicates
from streamlens.llm.packing import pack
from streamlens.llm.prefilter import without
from streamlens.session import new_run_folder


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without letters or whose language is in doubt."""
    return language.in_known_language(docs, language.learn(docs.where(~language.held_out())))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return keep_first_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its shingles of five words."""
    return without(docs, near_duplicates(docs).where("NOT kept").select("doc_id"), ["doc_id"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less."""
    return mix_sources(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every token of the mixture."""
    return pack(docs)


STAGES = [
    ("language", in_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, run_folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder.

    With a ``run_folder``, a second call after a failure starts behind the last
    stage that finished. What a stage wrote is removed once the next one has used it.
    """
    files = spark._jvm.org.apache.hadoop.fs.Path(run_folder or new_run_folder(spark, "corpus"))
    paths = [f"{files}/{number}" for number in range(len(STAGES))]
    system = files.getFileSystem(spark._jsc.hadoopConfiguration())
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    done = max((n for n, path in enumerate(paths) if system.exists(path_of(f"{path}/_SUCCESS"))), default=-1)
    docs = spark.read.parquet(paths[done] if done >= 0 else table_path(sf_dir, "documents"))
    for number, (_, stage) in list(enumerate(STAGES))[done + 1:]:
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(paths[number])
        docs = spark.read.parquet(paths[number])
        if number > done + 1:
            system.delete(path_of(paths[number - 1]), True)
    return docs
