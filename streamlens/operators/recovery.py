"""Log messages that cleaning loses, recovered from the raw text of rejected records.

Scrubbing deletes backslashes and cuts at an ampersand, which breaks messages whose
text holds either, and lists of messages are not opened at all. Here a record's text is
read as it was sent: unescaped once where it was escaped, then as the JSON value it starts
with. What follows that value is ignored, which Spark's JSON functions cannot tell from
an error, so a small Python function reads the rejected records.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import logs
from streamlens.schemas import PARSED_ROUTES

# Functions here run on executors; ship them by value so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS = {name.lower(): column for name, column in logs.ENVELOPE_MEMBERS.items()}
MESSAGES = "partition int, offset bigint, element int, log_type string, source string, line string, send_time string"
JSON_SPACE = " \t\r\n"


class _Number(str):
    """A number as it was written."""


class _Members(list):
    """The members of an object in order, repeats included."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(value) -> str:
    """JSON text of a value."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Members):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_text(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def messages_in(value: str | None) -> list[tuple[int, dict]]:
    """The messages that a raw text holds, with their position in its list."""
    if value is None:
        return []
    try:
        if re.match(r'[^"]*\\"', value):
            value = json.loads(f'"{value}"')
        decoder = json.JSONDecoder(object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
        found, _ = decoder.raw_decode(value.lstrip(JSON_SPACE))
    except (ValueError, RecursionError):
        return []
    if isinstance(found, _Members):
        found = [found]
    messages = []
    for element, message in enumerate(found if isinstance(found, list) else []):
        if isinstance(message, _Members):
            # The last repeat of a member counts, whatever its letter case.
            members = {MEMBERS[k.lower()]: v for k, v in message if k.lower() in MEMBERS}
            messages.append((element, {k: v if v is None or type(v) is str else _text(v) for k, v in members.items()}))
    return messages


def _open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in MESSAGES.split(", ")]
    for batch in batches:
        rows = [{"partition": partition, "offset": offset, "element": element, **members}
                for partition, offset, value in batch.itertuples(index=False) for element, members in messages_in(value)]
        yield pd.DataFrame(rows, columns=columns)


def recovered(rejects: DataFrame) -> DataFrame:
    """Messages of rejected records that reach a typed table after all, with their typed columns.

    Columns: partition, offset, element (the message's position in the record), line,
    outcome and a struct for each table, as :func:`streamlens.operators.logs.classify` gives them.
    """
    messages = rejects.select("partition", "offset", "value").mapInPandas(_open, MESSAGES)
    opened = logs.with_codes(messages.select("*", F.lit(None).cast("string").alias("value"), F.lit("{").alias("payload"), F.lit(True).alias("json_ok")))
    return logs.typed(opened, ("element",)).where(F.col("outcome").isin(list(PARSED_ROUTES.values())))


def recovered_lines(found: DataFrame) -> DataFrame:
    """One row per recovered message: its place, kind, user and unchanged line."""
    users = [F.when(F.col("outcome") == kind, F.col(f"{kind}.user_id")) for kind in PARSED_ROUTES.values()]
    return found.select("partition", "offset", "element", F.col("outcome").alias("kind"), F.coalesce(*users).alias("user_id"), "line")
