"""Pseudonyms of values that are written in several ways. All values are made up for these tests."""

import re

from transitlens.llm.pseudonyms import pseudonymised

SCHEMA = "doc_id long, text string, n_replaced long, done string"  # clashing names


def new_texts(spark, texts, key="k"):
    df = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)
    return [r.text for r in sorted(pseudonymised(df, key).collect(), key=lambda r: r.doc_id)]


def test_equal_numbers_stay_linked_in_every_layout(spark):
    numbers = ["+1 (017) 555-7713", "+1 017 555 7713", "+10175557713", "+49 301 234 567", "+49301234567"]
    new = new_texts(spark, numbers)
    digits = [re.sub(r"\D", "", t) for t in new]
    assert digits[0] == digits[1] == digits[2] != "10175557713" and digits[3] == digits[4] != "49301234567"
    assert [re.sub(r"\d", "0", t) for t in new] == [re.sub(r"\d", "0", t) for t in numbers] and digits[0][0] == "1" and digits[3][:2] == "49"


def test_addresses_stay_linked_in_either_case(spark):
    one, other, third = new_texts(spark, ["Ann@Example.com", "ann@example.com", "anm@example.com"])
    assert one.lower() == other != "ann@example.com" and one[0].isupper() and one[4].isupper() and third != other


def test_long_domains_and_texts(spark):
    far, many = "x@" + "a." * 200_000, "ann@example.com " * 3_000
    new = new_texts(spark, [far, many, many])
    assert new[0] == far and new[1] == new[2] and len(set(new[1].split())) == 1 and len(new[1]) == len(many)


def test_key_is_redacted_in_plans(spark):
    df = pseudonymised(spark.createDataFrame([(1, "ann@example.com")], "doc_id long, text string"), "not-to-be-seen")
    assert "not-to-be-seen" not in df._jdf.queryExecution().toString()
