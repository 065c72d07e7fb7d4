"""Language of whole texts by compression.

Each language has a dictionary of raw text. A text is compressed once with
every dictionary; the language whose dictionary leaves the fewest bytes wins, and
the lead over the second, in bytes and as a share of the compressed text,
decides how far to trust it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.prefilter import without
from streamlens.llm.scratch import Scratch

# Letters that each training text gives, where a language has enough texts.
PASSAGE_CHARS = 250
# Dictionaries are cut to one size: a larger one would have an advantage.
DICTIONARY_BYTES = 24_000
# Long texts are compressed piece by piece: in a longer piece, what the text
# itself has already said would count for more than the dictionary.
PIECE_CHARS = 4096
LEVEL = 6
# Each piece follows this much of the dictionary's own end. That part costs the
# same few bytes in any language, and keeps short texts from being stored raw.
LEAD_BYTES = 128
# Bytes of lead that halve the odds of the second language, and the least
# probability with which a language is accepted.
HALVING_BYTES, LEAST_SCORE = 2.0, 0.4
# The limit for the lead as a share of the compressed text is half the lead that
# all but this share of the training passages reach; it is never below the floor.
NARROW_SHARE, LEAST_LEAD = 0.02, 0.01
# Passages that the limit is fitted to, over all languages.
FITTED_PASSAGES = 2000
UNKNOWN = "und"

_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> str:
    """The words of a text: lower case, everything but letters as single spaces."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, bytes]:
    """One dictionary of raw text for each value of ``lang_col``.

    The fit reads a bounded sample of the distinct texts of each language,
    picked by a hash: copies count once. ``PASSAGE_CHARS`` letters of each come
    from a place that the hash picks too. A language whose texts are few gives
    longer passages, so that its dictionary reaches the full size wherever its
    texts hold that much. Rows without language or letters are left out.
    """
    known = docs.select(
        F.col(lang_col).alias("lang"), F.regexp_replace(text_col, r"[^\p{L}]+", " ").alias("text"),
        F.xxhash64(F.lit("sample"), text_col).alias("pick")).where("lang IS NOT NULL AND text RLIKE '[^ ]'")
    lengths = [PASSAGE_CHARS << k for k in range((DICTIONARY_BYTES // PASSAGE_CHARS).bit_length() + 1)]
    texts = known.groupBy("lang", "pick").agg(F.max(F.char_length(F.trim("text"))).alias("n"))
    # One less for each passage: both its ends can fall on a space.
    sums = texts.groupBy("lang").agg(*[F.sum(F.least("n", F.lit(most)) - 1).alias(str(most)) for most in lengths]).collect()
    if not sums:
        return {}
    chars = {r["lang"]: next((most for most in lengths if r[str(most)] > DICTIONARY_BYTES), lengths[-1]) for r in sums}
    # Twice the size of a dictionary, as the sampled passages differ in length.
    shares = {r["lang"]: min(1.0, 2 * DICTIONARY_BYTES / max(r[str(chars[r["lang"]])], 1)) for r in sums}

    def of_language(values: dict) -> Column:
        return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("lang"))

    chosen = known.where(F.pmod("pick", F.lit(1 << 20)) < of_language(shares) * (1 << 20))
    chosen = chosen.select("lang", "pick", F.trim("text").alias("text"), of_language(chars).alias("most"))
    start = F.pmod(F.xxhash64("pick"), F.greatest(F.char_length("text") - F.col("most"), F.lit(0)) + 1) + 1
    rows = chosen.select("lang", "pick", F.substring("text", start.cast("int"), F.col("most")).alias("text")).distinct().collect()
    passages: dict[str, list[str]] = {lang: [] for lang in chars}
    for row in sorted(rows, key=lambda r: (r["lang"], r["pick"], r["text"])):
        passages[row["lang"]].append(letters(row["text"]))
    return {lang: " ".join(parts).encode()[:DICTIONARY_BYTES] for lang, parts in passages.items() if any(parts)}


def _packers(dictionaries: dict[str, bytes]) -> dict[str, tuple[bytes, zstandard.ZstdCompressor]]:
    packers = {}
    for lang, data in sorted(dictionaries.items()):
        words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        packers[lang] = data[-LEAD_BYTES:], zstandard.ZstdCompressor(
            level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
    return packers


def _leads(packers: dict, pieces: list[bytes]) -> tuple[str, int, list[int]]:
    """The best language, its compressed size, and its lead over each of the others."""
    sizes = {lang: sum(len(p.compress(lead + x)) for x in pieces) for lang, (lead, p) in packers.items()}
    best = min(sizes, key=sizes.get)
    return best, sizes[best], [n - sizes[best] for lang, n in sizes.items() if lang != best]


def least_lead(dictionaries: dict[str, bytes]) -> float:
    """The lead, as a share of the compressed text, below which a language is in doubt.

    It is fitted to the training text: passages from one half of each dictionary
    are compressed with the other halves, so that no passage meets itself.
    """
    halves = [{lang: data[:len(data) // 2] for lang, data in dictionaries.items()},
              {lang: data[len(data) // 2:] for lang, data in dictionaries.items()}]
    each = max(FITTED_PASSAGES // (2 * max(len(dictionaries), 1)), 1)
    found = []
    for own, other in (halves, halves[::-1]):
        packers = _packers({lang: data for lang, data in other.items() if data})
        for lang, data in own.items():
            for i in range(0, len(data) - PASSAGE_CHARS + 1, PASSAGE_CHARS)[:each]:
                best, size, behind = _leads(packers, [data[i:i + PASSAGE_CHARS]])
                if best == lang and behind:
                    found.append(min(behind) / size)
    return max(sorted(found)[int(len(found) * NARROW_SHARE)] / 2, LEAST_LEAD) if found else LEAST_LEAD


def _classifier(dictionaries: dict[str, bytes]):
    limit = least_lead(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = _packers(dictionaries)

        def judge(text: str | None) -> tuple[str, float, bool]:
            text = letters(text or "")
            if not text or not packers:
                return UNKNOWN, 0.0, True
            best, size, behind = _leads(packers, [text[i:i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)])
            score = 1 / (1 + sum(2 ** -min(n / HALVING_BYTES, n / size / limit, 500) for n in behind))
            return best, score, score < LEAST_SCORE or min(behind, default=size) < limit * size

        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64()), "rejected": pa.array([x[2] for x in found], pa.bool_())})
    return run


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text: ``(id_col, lang_pred, score, rejected)``.

    One row for each row of ``docs``. ``score`` is the probability of the best
    language, from 1 / languages to 1. Texts that are null or hold no letter
    are ``und`` with score 0. ``rejected`` marks those, the texts whose score is
    below ``LEAST_SCORE``, and those whose lead over the second language is
    narrow for their length (see ``least_lead``); their best language is still
    named. Ties go to the first language in alphabetical order and are rejected.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _classifier(dictionaries), f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def in_known_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is not in doubt, with all their columns.

    Only ids and texts go through Python, in small batches; the other rows are
    then left out by their ids, which are unique.
    """
    with Scratch(docs.sparkSession, "languages") as scratch:
        judged = identify(docs, dictionaries, id_col, text_col)
        return without(docs, scratch.result(judged.where("rejected").select(id_col)), [id_col])


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1, F.lit(False))
