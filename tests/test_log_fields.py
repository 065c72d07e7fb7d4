"""The profile of log fields against a walk over all lines."""

from __future__ import annotations

import brute
import pytest
from helpers import pandas_rows, rows_of

from streamlens.plans import log_tables


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_profile_matches_a_walk_over_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    values = {}
    for r in brute.distinct_by_record(pandas_rows(spark, folder, "app_log_feed")):
        payload = (r["value"] or "").replace("\\", "").split("&", 1)[0]
        envelope = brute.open_envelope(payload) if payload and payload[0] != "[" else None
        if envelope is None or envelope["line"] is None:
            continue
        codes = brute.strict_int(envelope["logtype"]), brute.strict_int(envelope["source"])
        if None in codes:
            continue
        for at, piece in enumerate(envelope["line"].split("|")):
            field, value = (piece.partition("=")[::2]) if codes == (2, 3) else (str(at), piece)
            values.setdefault((*codes, field), []).append(value)
    got = {tuple(r.values())[:3]: tuple(r.values())[3:] for r in rows_of(log_tables.log_field_profile(spark, folder))}
    assert got == {key: (sum(v != "" for v in vs), vs.count(""), len(set(vs) - {""}), sum(brute.strict_int(v) is not None for v in vs), max(map(len, vs)))
                   for key, vs in values.items()}
