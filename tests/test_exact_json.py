"""What counts as one JSON object, and which value of a field counts.  All texts are
made up for the test."""

import pytest

from heartflow.operators.parse import parse_payload

READINGS = {
    '{"Age":45}': {"Age": 45},
    "{'Age':45,'Sex':'M'}": {"Age": 45, "Sex": "M"},
    '{"Age":45}]': None,
    '{"Age":45}] junk': None,
    '{"Age":45},{"Age":46}': None,
    '[{"Age":45}]': None,
    "null": None,
    "": None,
    "{}": {},
    '{"Age":45,"Age":"x"}': {},
    '{"Age":45,"Sex":"F","Age":46.5}': {"Sex": "F"},
    '{"Age" :45,"Age":"x"}': {},
    '{"Age":"x","Age":45}': {"Age": 45},
    '{"Sex":"a\\"b","Sex":null,"Age":1}': {"Age": 1},
    '{"Age":45,"note":"\\"Age\\":"}': {"Age": 45},
    '{"Oldpeak":"Infinity","Age":1}': {"Age": 1},
    '{"Oldpeak":"NaN"}': {},
    '{"Oldpeak":Infinity}': {"Oldpeak": float("inf")},
    '{"Oldpeak":1.5,"Oldpeak":"x"}': {},
    '{"Sex":"NaN","note":1}': {"Sex": "NaN"},
    '{"Age": 45, "Sex": "M", "MaxHR": 150}': {"Age": 45, "Sex": "M", "MaxHR": 150},
    '{"Sex":1,"Age":45.0}': {"Sex": "1"},
}


def test_readings(spark):
    rows = spark.createDataFrame([(text.encode(),) for text in READINGS], "value binary")
    found = parse_payload(rows, keep=("value",)).collect()
    got = {}
    for row in found:
        fields = {k: v for k, v in row.asDict().items() if v is not None and k not in ("value", "malformed")}
        got[bytes(row["value"]).decode()] = None if row["malformed"] else fields
    assert got == READINGS
