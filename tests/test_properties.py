"""Property tests: the Spark cell reader against a plain-Python statement of the same rule."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from transitlens.functions.numeric import clean_count, parse_decimal

PLAIN_DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def python_reading(text):
    if text is None or not PLAIN_DECIMAL.fullmatch(text):
        return None
    value = float(text.strip())
    return value if math.isfinite(value) else None


cells = st.one_of(st.none(), st.text(alphabet=" 0123456789.eE+-xNa", max_size=7))


@settings(max_examples=8, deadline=None)
@given(st.lists(cells, min_size=40, max_size=40))
def test_reader_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(parse_decimal("c").alias("p"), clean_count("c").alias("k")).collect()
    for text, row in zip(texts, rows):
        want = python_reading(text)
        assert row.p == want, text
        assert row.k == (0.0 if want is None else want), text
