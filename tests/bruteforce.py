"""Plain-Python versions of the reading rules, used to check the Spark jobs
row by row on small tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow.parquet as pq

INT_FIELDS = {"Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR"}
STR_FIELDS = {"Sex", "ChestPainType", "RestingECG", "ExerciseAngina", "ST_Slope", "DEVICE_ID"}
FIELDS = ["Age", "Sex", "ChestPainType", "RestingBP", "Cholesterol", "FastingBS", "RestingECG", "MaxHR",
          "ExerciseAngina", "Oldpeak", "ST_Slope", "DEVICE_ID"]
VOCAB = {
    "Sex": {"F": 0, "M": 1},
    "ChestPainType": {"ASY": 0, "ATA": 1, "NAP": 2, "TA": 3},
    "RestingECG": {"Normal": 0, "ST": 1},
    "ExerciseAngina": {"N": 0, "Y": 1},
    "ST_Slope": {"Down": 0, "Flat": 1, "Up": 2},
}


class _Num:
    def __init__(self, text, kind):
        self.text, self.kind = text, kind


def _loads(text: str):
    return json.loads(
        text,
        parse_int=lambda t: _Num(t, "int"),
        parse_float=lambda t: _Num(t, "float"),
        parse_constant=lambda t: _Num(t, "const"),
    )


def parse_value(raw: bytes | None) -> tuple[dict | None, bool]:
    """(fields, malformed) for one log value."""
    if raw is None:
        return None, True
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, True
    s = text.strip()
    if s.startswith("{'"):
        s = s.replace("'", '"')
    try:
        obj = _loads(s)
    except ValueError:
        return None, True
    if not isinstance(obj, dict):
        return None, True
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in INT_FIELDS:
            ok = isinstance(v, _Num) and v.kind == "int" and -(2**31) <= int(v.text) < 2**31
            out[f] = int(v.text) if ok else None
        elif f == "Oldpeak":
            out[f] = float(np.float32(float(v.text))) if isinstance(v, _Num) else None
        else:
            if isinstance(v, str):
                out[f] = v
            elif isinstance(v, _Num):
                out[f] = v.text
            else:
                out[f] = None
    return out, False


def log_records(path: str) -> dict[tuple[int, int], dict]:
    """Distinct heartbeat records of a log table, parsed."""
    t = pq.read_table(path).to_pylist()
    out = {}
    for r in t:
        if r["topic"] != "heartbeat":
            continue
        fields, malformed = parse_value(r["value"])
        out[(r["partition"], r["offset"])] = {
            "timestamp": r["timestamp"],
            "fields": fields or {f: None for f in FIELDS},
            "malformed": malformed,
        }
    return out


def classify(rec: dict) -> tuple[str | None, dict | None]:
    """(reason, encoded) of a parsed record."""
    if rec["malformed"]:
        return "malformed", None
    f = dict(rec["fields"])
    if any(f[k] is None for k in FIELDS) or math.isnan(f["Oldpeak"]):
        return "incomplete", None
    if f["RestingECG"] == "Abnormal":
        f["RestingECG"] = "ST"
    codes = {}
    for c, m in VOCAB.items():
        if f[c] not in m:
            return "unseen_category", None
        codes[c] = m[f[c]]
    if math.isinf(f["Oldpeak"]):
        return "non_finite", None
    enc = dict(f)
    enc.update(codes)
    return None, enc


def score(enc: dict) -> float:
    return (2 * enc["RestingBP"] + enc["Cholesterol"] + 40 * enc["FastingBS"] + 60 * enc["ExerciseAngina"]
            + 40 * enc["Oldpeak"] - 40 * enc["ST_Slope"] - 740)
