"""Property test: fixed-width parsing equals a plain-Python cut-trim-check-round of each field."""

import re
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.sources.housing import HOUSING_LAYOUT, parse_fixed_width

PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")

field_text = st.one_of(
    st.decimals(min_value=-99999, max_value=99999, places=3, allow_nan=False).map(str),
    st.integers(min_value=0, max_value=9999999).map(str),
    st.sampled_from(["", "NA", "  ", "1.2.3", "-", ".", "+.5", "\t7", "１２"]),
)


def _nearest_float32(text: str) -> float:
    """The float32 nearest to the exact decimal value; halfway cases go to the even significand."""
    exact = Decimal(text)
    guess = np.float32(float(exact))
    around = [np.nextafter(guess, np.float32(-np.inf)), guess, np.nextafter(guess, np.float32(np.inf))]
    return float(min(around, key=lambda f: (abs(Decimal(float(f)) - exact), int(np.float32(f).view(np.uint32)) & 1)))


def _python_parse(line: str):
    out = []
    for _, start, width in HOUSING_LAYOUT:
        text = line[start - 1 : start - 1 + width].strip(" ")
        out.append(_nearest_float32(text) if PLAIN.fullmatch(text) else None)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(field_text, min_size=14, max_size=14), min_size=1, max_size=20), cut=st.integers(0, 110))
def test_parse_matches_python(spark, lines, cut):
    values = []
    for fields in lines:
        # Right-align each made-up field in its slot; fields longer than the slot overflow into the next.
        line = "".join(f"{text:>{width}}" for text, (_, _, width) in zip(fields, HOUSING_LAYOUT))
        values.append(line[: max(cut, 0)] if cut < 96 else line)
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string")
    got = {r.line_no: [r[name] for name, _, _ in HOUSING_LAYOUT] for r in parse_fixed_width(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == _python_parse(v)
