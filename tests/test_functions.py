"""Column rules: phones, extensions, names, e-mails, addresses, dates and money."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.functions import contacts, dates, money, text

# Invented phone numbers for the test (the 555 exchange is reserved for fiction).
PHONE_CASES = [
    ("514-555-0199", "514-555-0199", None),
    ("1 (418) 555-0123", "418-555-0123", None),
    ("+1 (450) 555-0142 x123", "450-555-0142", "123"),
    ("819.555.0177x5", "819-555-0177", None),
    ("514 555 0199 x", "514-555-0199", None),
    ("514-555-0199 X12", "455-501-9912", None),
    ("514-555-0199 poste 42", "455-501-9942", None),
    ("514-555-0199 ext. 42", "514-555-0199", "t. 42"),
    ("5145550199x12x34", "514-555-0199", "12x34"),
    ("555-0199", "555-555-0199", None),
    ("12", "12-12-12", None),
    ("x99", "--", "99"),
    ("", "--", None),
    ("５１４-555-0199", "555-555-0199", None),  # full-width digits are not digits
    (None, None, None),
]


def test_phone_layout_and_extension(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PHONE_CASES], "phone string")
    got = df.select("phone", contacts.format_phone("phone").alias("f"), contacts.phone_extension("phone").alias("e"))
    rows = {r["phone"]: (r["f"], r["e"]) for r in got.collect()}
    for phone, formatted, ext in PHONE_CASES:
        assert rows[phone] == (formatted, ext), phone


def test_phone_variants(spark):
    df = spark.createDataFrame([("514-555-0199 poste 42",), ("+1 (450) 555-0142 x123",), (None,)], "phone string")
    rows = df.select(contacts.phone_without_extension("phone").alias("a"),
                     contacts.phone_with_extension("phone").alias("b")).collect()
    assert [tuple(r) for r in rows] == [("455-501-9942", "--"), ("555-014-2123", "450-555-0142"), (None, None)]


def test_names_split_on_single_spaces(spark):
    # Invented names for the test.
    names = ["Marie Tremblay", "Jean Luc Côté", "Zoé", " Lead", "Two  Spaces", "No Break", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select(contacts.name_part("name", 1).alias("a"), contacts.name_part("name", 2).alias("b")).collect()
    assert [tuple(r) for r in rows] == [
        ("Marie", "Tremblay"), ("Jean", "Luc"), ("Zoé", ""), ("", "Lead"), ("Two", ""),
        ("No Break", ""), (None, None)]


def test_email_drops_all_unicode_white_space(spark):
    names = ["Jean Luc Côté", "A B\tC\nD", "  x  ", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(contacts.email_from_name("name")).collect()]
    assert got == ["JeanLucCôté@email.com", "ABCD@email.com", "x@email.com", None]


def test_address_rule(spark):
    cases = [("1 rue A\nLaval, QC", True), ("2 rue B, Québec", True), ("3 rue C Suite 2, QC", False),
             ("4 rue D Apt. 3, QC", False), ("5 rue E, Quebec", False), ("6 rue F, ON", False), ("7, Qc", False)]
    df = spark.createDataFrame(cases, "a string, keep boolean")
    rows = df.select(contacts.is_regional_address("a").alias("k"), "keep",
                     contacts.one_line_address("a").alias("line")).collect()
    assert all(r["k"] == r["keep"] for r in rows)
    assert rows[0]["line"] == "1 rue A, Laval, QC"


def test_strict_iso_date(spark):
    df = spark.createDataFrame([("20240302",)], "d string")
    assert df.select(dates.iso_date("d")).first()[0] == "2024-03-02"
    with pytest.raises(Exception):
        spark.createDataFrame([("20240230",)], "d string").select(dates.iso_date("d")).collect()


def test_date_keys(spark):
    cases = ["20240302", "20250230", "2025-03-04", "2024022", "２０２４０３０２", None, "20240229", "20230229"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    got = [r[0] for r in df.select(dates.parse_date_key("d").cast("string")).collect()]
    assert got == ["2024-03-02", None, None, None, None, None, "2024-02-29", None]


def test_run_and_rate_dates(spark):
    df = spark.createDataFrame([("landing/raw/run_date=2024-03-14/b.json", "rates/eur/2024-03-02.json")], "b string, r string")
    row = df.select(dates.run_date("b").cast("string"), dates.rate_file_date("r").cast("string")).first()
    assert tuple(row) == ("2024-03-14", "2024-03-02")


CURRENCY_CASES = [(999.0, 90.0, 1.5, 16.65), (1.0, 8.0, 1.0, 0.12), (2.675, 1.0, 1.0, 2.67), (2.665, 1.0, 1.0, 2.67)]


def test_currency_golden_cases(spark):
    df = spark.createDataFrame(CURRENCY_CASES, "amount double, inr double, cad double, expected double")
    rows = df.select(money.round_cents(F.col("amount") * (F.col("cad") / F.col("inr"))).alias("got"), "expected").collect()
    assert [r["got"] for r in rows] == [r["expected"] for r in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10**8, max_value=10**8).map(lambda n: n / 1000.0),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda n: n / 200.0),
), min_size=1, max_size=200))
def test_round_cents_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(money.round_cents("x")).collect()]
    for v, g in zip(values, got):
        expected = round(v, 2)
        assert g == expected or (expected == 0 and g == 0), (v, g, expected)


def test_round_cents_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(money.round_cents("x")).first()[0] is None


def test_store_id_and_basket_total(spark):
    df = spark.createDataFrame(
        [([("a", None), ("b", 3.0)],), ([("a", None)],), ([],), (None,), ([("a", 0.1), ("a", 0.1), ("b", 5.3)],)],
        "items array<struct<product_id:string,price:double>>")
    rows = df.select(money.store_id_for(F.array_size("items")).alias("s"),
                     money.basket_total("items").cast("string").alias("t")).collect()
    assert [tuple(r) for r in rows] == [(12002, "3.00"), (12001, None), (12000, None), (None, None), (12003, "5.50")]
    ten = spark.range(1).select(money.store_id_for(F.lit(10)).alias("s")).first()["s"]
    assert ten == 120010


def test_price_overflow_raises(spark):
    df = spark.createDataFrame([(123456789.0,)], "p double")
    with pytest.raises(Exception):
        df.select(money.item_price("p")).collect()


def test_catalog_text_rules(spark):
    values = ['"1299"', " 1299 ", "1299.00", "", "NA", None, "12a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.parse_decimal_text(text.strip_quotes("v"))).collect()]
    assert got == [1299.0, 1299.0, 1299.0, None, None, None, None]
    assert not any(isinstance(g, float) and math.isnan(g) for g in got)


def _layout(d: str) -> str:
    n = len(d)

    def sub(start, length):
        start = max(start, 1)
        return d[start - 1:start - 1 + length]

    return f"{sub(n - 9, 3)}-{sub(n - 6, 3)}-{sub(n - 3, 4)}"


def _python_rules(phone):
    """The phone rules stated directly in Python, as a brute-force check."""
    if phone is None:
        return None, None
    before = phone.split("x", 1)[0]
    digits = "".join(ch for ch in before if "0" <= ch <= "9")
    p = phone.find("x") + 1
    ext = phone[p:] if p > 0 and len(phone) - p > 1 else None
    return _layout(digits), ext


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789xX -.()+５e", max_size=24), min_size=1, max_size=60))
def test_phone_rules_match_a_direct_statement(spark, phones):
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    rows = df.select(contacts.format_phone("phone").alias("f"), contacts.phone_extension("phone").alias("e")).collect()
    for phone, row in zip(phones, rows):
        assert (row["f"], row["e"]) == _python_rules(phone), phone
