"""Replacing personal data by pseudonyms of the same format.

Card numbers, telephone numbers, IP and e-mail addresses and dates are found
by pattern and validated; each is then moved by a keyed Feistel permutation to
another value of its format.  Equal values get equal pseudonyms in all
documents, different ones differ, and nothing has to be stored or joined.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transitlens.llm.tables import documents, let, texts

#: What is looked for, in order of preference where several fit.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    "card": r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
#: Country codes of telephone numbers; they stay.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ROUNDS = 4
#: Dates move within 400 years, which have 189 x 773 days.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
#: What Spark must redact in plans and event logs, which show the key otherwise.
REDACTED = "pseudonym-key=[^;]*;"


def _number(key: str, turn: int, other: Column, digits: int = 12) -> Column:
    """A keyed pseudo-random number for one Feistel turn."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(turn), other.cast("string")), 256), 1, digits), 16, 10).cast("long")


def permuted_text(text: Column, key: str) -> Column:
    """``text`` with its ASCII letters and digits permuted; each character keeps its kind, others stay."""
    def moved(half: Column, other: Column, turn: int) -> Column:
        def character(c: Column, by: Column) -> Column:
            code = F.ascii(c)
            of = lambda first, n: F.char(F.lit(first) + (code - first + by) % n)
            return F.when(code.between(48, 57), of(48, 10)).when(code.between(65, 90), of(65, 26)).when(code.between(97, 122), of(97, 26)).otherwise(c)

        seed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(turn), other), 256)
        return let(seed, lambda s: F.array_join(F.transform(
            F.filter(F.split(half, ""), lambda c: c != ""),
            lambda c, i: character(c, F.conv(s.substr((i * 4) % 61 + 1, F.lit(4)), 16, 10).cast("int")),
        ), ""))

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(text.substr(F.lit(1), middle).alias("a"), text.substr(middle + 1, F.length(text)).alias("b"))
    turns = F.array(*(F.lit(t) for t in range(ROUNDS)))
    swap = lambda h, t: F.when(t % 2 == 0, F.struct(moved(h["a"], h["b"], t).alias("a"), h["b"].alias("b"))).otherwise(F.struct(h["a"].alias("a"), moved(h["b"], h["a"], t).alias("b")))
    return F.aggregate(turns, halves, swap, lambda h: F.concat(h["a"], h["b"]))


def permuted_number(number: Column, sizes: tuple[int, int], key: str) -> Column:
    """A number below ``sizes[0] * sizes[1]`` permuted among these."""
    pair = F.struct(F.floor(number / sizes[1]).cast("long").alias("a"), (number % sizes[1]).cast("long").alias("b"))
    turn = lambda p, t: F.when(
        t % 2 == 0, F.struct(((p["a"] + _number(key, t, p["b"])) % sizes[0]).alias("a"), p["b"].alias("b"))
    ).otherwise(F.struct(p["a"].alias("a"), ((p["b"] + _number(key, t, p["a"])) % sizes[1]).alias("b")))
    return F.aggregate(F.array(*(F.lit(t) for t in range(ROUNDS))), pair, turn, lambda p: p["a"] * sizes[1] + p["b"])


def _check_sum(digits: Column, first_doubled: int) -> Column:
    """The Luhn sum of ``digits`` read from the right; ``first_doubled`` is 1 if the last digit counts once, 0 if twice."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(i % 2 == first_doubled, c.cast("int") * 2).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x))


def _digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _laid_out(like: Column, digits: Column) -> Column:
    """``digits`` in the places that ``like`` has digits in."""
    before = lambda i: F.length(_digits_of(like.substr(F.lit(1), i + 1)))
    return F.array_join(F.transform(F.filter(F.split(like, ""), lambda c: c != ""), lambda c, i: F.when(c.between("0", "9"), digits.substr(before(i), F.lit(1))).otherwise(c)), "")


def _phone(found: Column, key: str) -> Column:
    """Another number of the same country; only the digits count, so it is the same for all ways of writing the number."""
    def new(digits: Column) -> Column:
        return let(F.regexp_extract(digits, COUNTRY, 0), lambda country: F.concat(country, permuted_text(digits.substr(F.length(country) + 1, F.length(digits)), key)))

    return let(let(_digits_of(found), new), lambda digits: _laid_out(found, digits))


def _email(found: Column, key: str) -> Column:
    """Another address with the same ending; capitals stay where they were, but don't count."""
    ending = F.regexp_extract(found, r"\.[A-Za-z]+$", 0)
    new = permuted_text(F.lower(found.substr(F.lit(1), F.length(found) - F.length(ending))), key)
    capital = lambda i: found.substr(i + 1, F.lit(1)).rlike("[A-Z]")
    cased = let(new, lambda n: F.array_join(F.transform(F.filter(F.split(n, ""), lambda c: c != ""), lambda c, i: F.when(capital(i), F.upper(c)).otherwise(c)), ""))
    return F.concat(cased, ending)


def _card(found: Column, key: str) -> Column:
    """A card number with a valid check digit gets another; its spaces and dashes stay where they were.

    An expiry date or security code may follow the number, so where the whole
    has no valid check digit, the longest part before a space or dash that has
    one is the number.
    """
    def new(digits: Column) -> Column:
        body = permuted_text(digits.substr(F.lit(1), F.length(digits) - 1), key)
        return let(body, lambda b: F.concat(b, ((10 - _check_sum(b, 0) % 10) % 10).cast("string")))

    valid = lambda number: let(_digits_of(number), lambda d: (F.length(d) >= 13) & (_check_sum(d, 1) % 10 == 0))
    ends = F.filter(F.sequence(F.greatest(F.length(found), F.lit(13)), F.lit(13), F.lit(-1)), lambda n: ~found.substr(n + 1, F.lit(1)).rlike(r"\d") & found.substr(n, F.lit(1)).rlike(r"\d"))
    number = F.get(F.filter(F.transform(ends, lambda n: found.substr(F.lit(1), n)), valid), F.lit(0))
    return let(number, lambda x: F.when(x.isNull(), found).otherwise(F.concat(let(new(_digits_of(x)), lambda d: _laid_out(x, d)), found.substr(F.length(x) + 1, F.length(found)))))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERNS``; a match that isn't valid stays as it is."""
    octets = F.split(found, r"\.")
    octet = lambda i: octets[i].cast("long")
    address = permuted_number(((octet(0) * 256 + octet(1)) * 256 + octet(2)) * 256 + octet(3), (65536, 65536), f"{key}ip")
    dotted = let(address, lambda a: F.concat_ws(".", *(F.floor(a / 256**i).cast("long") % 256 for i in (3, 2, 1, 0))))
    day = F.datediff(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved_day = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAYS, f"{key}date").cast("int")), "yyyy-MM-dd")
    return (
        F.when(found.contains("@"), _email(found, f"{key}email"))
        .when(found.rlike(f"^{PATTERNS['ip']}$"), dotted)
        .when(found.rlike(f"^{PATTERNS['date']}$"), F.when(day.between(0, DAYS[0] * DAYS[1] - 1), moved_day).otherwise(found))
        .when(found.startswith("+"), _phone(found, f"{key}phone"))
        .otherwise(_card(found, f"{key}card"))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data replaced: doc_id, text, n_replaced.

    Card numbers are replaced if their check digit is right, dates if they
    exist and lie in 1800 to 2199.  Equal values get equal pseudonyms, however
    numbers are spaced and addresses capitalised.  The same ``key`` gives the
    same pseudonyms in later runs.  It is part of the query's plan: unless the
    session says otherwise, Spark is told to redact it there.  Texts of any
    length are searched as a whole; a null text becomes empty, repeated rows are
    treated alike, and an empty table gives an empty result.
    """
    if docs.sparkSession.conf.get("spark.sql.redaction.string.regex", None) is None:
        docs.sparkSession.conf.set("spark.sql.redaction.string.regex", REDACTED)
    key = f"pseudonym-key={key};"
    pattern = "|".join(PATTERNS.values())
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def put_back(own: Column) -> Column:
        return let(F.transform(own, lambda x: pseudonym(x, key)), lambda new: F.struct(
            F.array_join(F.zip_with(F.split("text", pattern, -1), new, lambda kept, x: F.concat(kept, F.coalesce(x, F.lit("")))), "").alias("text"),
            F.size(F.filter(F.arrays_zip(own.alias("old"), new.alias("new")), lambda p: p["old"] != p["new"])).cast("long").alias("n"),
        ))

    unchanged = F.struct(F.col("text").alias("text"), F.lit(0).cast("long").alias("n"))
    done = let(found, lambda own: F.when(F.size(own) > 0, put_back(own)).otherwise(unchanged))
    return texts(docs).select("doc_id", done.alias("done")).select("doc_id", "done.text", F.col("done.n").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents pseudonymised with the key in ``spark.transitlens.pseudonym.key``, or one made for this run."""
    return pseudonymised(documents(spark, tables_dir), spark.conf.get("spark.transitlens.pseudonym.key", None) or secrets.token_hex(16))
