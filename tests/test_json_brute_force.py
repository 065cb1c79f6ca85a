"""The JSON Lines parser against a plain-Python reading of the same lines."""

from __future__ import annotations

import json
import math
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from taxiflow.plans import jobs

FLOATS = ("lon", "lat", "tms", "frac")
INTS = ("roads", "time", "route")
TEXTS = ("route_heading", "route_geom")


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value.strip())
        except ValueError:
            return None
    return None


def _to_int(value):
    x = _number(value)
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    n = int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return n if -(2**63) <= n < 2**63 else None


def _to_float(value):
    if value is None:
        return None
    x = _number(value)
    return math.nan if x is None else x


def _array(obj, key):
    value = obj.get(key)
    return value if isinstance(value, list) else []


def brute_force(lines):
    kept = {}
    for line_id, source_file, record in lines:
        try:
            obj = json.loads(record.strip())
        except ValueError:
            continue
        if not isinstance(obj, dict) or _to_int(obj.get("trip_index")) is None:
            continue
        trip_index = _to_int(obj["trip_index"])
        row = dict(line_id=line_id, source_file=source_file, trip_index=trip_index, devid=_to_int(obj.get("devid")))
        row.update({k: [_to_float(v) for v in _array(obj, k)] for k in FLOATS})
        row.update({k: [_to_int(v) for v in _array(obj, k)] for k in INTS})
        row.update({k: [v for v in _array(obj, k) if v is not None] for k in TEXTS})
        key = (source_file, trip_index)
        if key not in kept or line_id < kept[key]["line_id"]:
            kept[key] = row
    return kept


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(data_dir, "trip_records_json.parquet")).to_pylist()
    expected = brute_force([(r["line_id"], r["source_file"], r["record"]) for r in table])
    got = {(r["source_file"], r["trip_index"]): r.asDict() for r in jobs.ingest_json_trip_records(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for column, value in row.items():
            assert _same(got[key][column], value), (key, column, got[key][column], value)
