"""Request body parsing against a Python brute force over the stored payloads.

Bodies are split-layout JSON; a body that does not parse or lacks columns
or data yields no rows.  Cells bind to features by column name: JSON
numbers and numeric strings are numbers, anything else (null, 'n/a', a
missing column) is null.
"""

import json
import math
import os
import re

import pandas as pd
import pytest

from verdant.plans import io

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def cell_value(cell):
    if isinstance(cell, bool) or cell is None:
        return None
    if isinstance(cell, (int, float)):
        return float(cell)
    if isinstance(cell, str) and NUMBER.match(cell.strip()):
        return float(cell.strip())
    return None


def expected_rows(payloads: pd.DataFrame) -> dict:
    out = {}
    for rid, body in payloads.drop_duplicates("request_id")[["request_id", "body"]].itertuples(index=False):
        try:
            doc = json.loads(body)
        except (json.JSONDecodeError, TypeError):
            continue
        if not isinstance(doc, dict) or doc.get("columns") is None or doc.get("data") is None:
            continue
        cols = doc["columns"]
        for pos, row in enumerate(doc["data"]):
            values = []
            for f in FEATURES:
                at = cols.index(f) if f in cols else -1
                values.append(cell_value(row[at]) if 0 <= at < len(row) else None)
            out[(int(rid), pos)] = tuple(values)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_batch_scan_matches_python_parsing(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = expected_rows(pd.read_parquet(os.path.join(root, "request_payloads.parquet")))
    got = {
        (r.request_id, r.pos): tuple(r[f] for f in FEATURES)
        for r in io.json_batch_scan(spark, root).collect()
    }
    assert set(got) == set(expected)
    for key, values in expected.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))
