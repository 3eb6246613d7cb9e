"""Raw JSON-lines loading, catalog cleaning and rate documents."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tillwise.plans.price_lists import publish_price_lists
from tillwise.sources import catalog, rates

_TEXT = (str, type(None))
_NUM = (int, float, type(None))
KEYS = ("id", "date", "store_id", "items", "customer")


def _fits(doc: dict) -> bool:
    lower = [k.lower() for k in doc]
    if len(set(lower)) != len(lower):
        return False
    v = {k.lower(): val for k, val in doc.items()}
    if not isinstance(v.get("id"), _TEXT) or not isinstance(v.get("date"), _TEXT):
        return False
    s = v.get("store_id")
    if s is not None and (isinstance(s, bool) or not isinstance(s, int) or not -2**31 <= s < 2**31):
        return False
    items = v.get("items")
    if items is not None:
        if not isinstance(items, list):
            return False
        for e in items:
            if e is None:
                continue
            if not isinstance(e, dict) or not isinstance(e.get("product_id"), _TEXT):
                return False
            if isinstance(e.get("price"), bool) or not isinstance(e.get("price"), _NUM):
                return False
    c = v.get("customer")
    if c is not None:
        if not isinstance(c, dict):
            return False
        if isinstance(c.get("id"), bool) or not isinstance(c.get("id"), (int, type(None))):
            return False
        if not all(isinstance(c.get(k), _TEXT) for k in ("name", "email", "address", "phone", "card_number")):
            return False
    return True


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("duplicate key")
    return dict(pairs)


def brute_force_report(rows):
    """Per file: (lines, blank, bad, first_bad, documents, repaired) computed in Python."""
    out = {}
    for file_name, line_no, payload in rows:
        r = out.setdefault(file_name, [0, 0, 0, None, 0, 0])
        r[0] += 1
        try:
            payload.decode("utf-8")
        except UnicodeDecodeError:
            r[5] += 1
        text = payload.decode("utf-8", errors="replace")
        if re.fullmatch(r"\s*", text):
            r[1] += 1
            continue
        try:
            value = json.loads(text, object_pairs_hook=_no_duplicate_keys)
        except ValueError:
            value = ValueError
        elements = value if isinstance(value, list) else [value]
        if value is ValueError or not all(isinstance(e, dict) and _fits(e) for e in elements):
            r[2] += 1
            r[3] = line_no if r[3] is None else min(r[3], line_no)
        else:
            r[4] += len(elements)
    return out


def _lines(spark, payloads, file_name="f1"):
    rows = [(file_name, i + 1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, payload binary")


def test_catalog_cleaning(spark):
    rows = [('"P1"', '"1299"', ' "Blue"'), ("P2", " 1299.00 ", ""), ("P3", "NA", "NA"), ("P4", None, None),
            ("P5", "12", '" Blue"')]
    df = spark.createDataFrame(rows, "product_id string, price_inr string, primary_color string")
    got = [tuple(r) for r in catalog.clean_catalog(df).select("product_id", "price", "primary_color").collect()]
    assert got == [("P1", 1299.0, ' "Blue'), ("P2", 1299.0, "NA"), ("P3", None, "NA"), ("P4", None, "NA"),
                   ("P5", 12.0, " Blue")]


def test_catalog_csv_reader(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text('ProductID,Price (INR),PrimaryColor,Description\n1,"1299",Blue,"Shirt, slim"\n2,,,"two\nlines"\n',
                    encoding="utf-8")
    got = catalog.clean_catalog(catalog.read_catalog_csv(spark, str(path))).orderBy("product_id").collect()
    assert [(r.product_id, r.price, r.primary_color, r.description) for r in got] == [
        ("1", 1299.0, "Blue", "Shirt, slim"), ("2", None, "NA", "two\nlines")]


def test_rate_documents(spark, tmp_path):
    for day, body in [("2024-03-02", {"eur": {"inr": 90.0, "cad": 1.5}}), ("2024-03-03", {"eur": {"inr": 0.0, "cad": 1.5}}),
                      ("2024-03-04", {"eur": {"inr": 88.0}})]:
        (tmp_path / f"{day}.json").write_text(json.dumps(body, indent=2), encoding="utf-8")
    docs = rates.read_rate_documents(spark, str(tmp_path))
    docs = docs.withColumn("file_name", F.regexp_extract("file_name", r"([0-9-]+\.json)$", 1))
    got = {str(r.rate_date): (r.inr_to_cad, r.usable) for r in rates.cross_rates(rates.rate_snapshots(docs)).collect()}
    assert got == {"2024-03-02": (1.5 / 90.0, True), "2024-03-03": (None, False), "2024-03-04": (None, False)}


def test_only_the_rate_files_of_the_named_days_are_opened(spark, tmp_path):
    for day in range(1, 10):
        (tmp_path / f"2025-03-0{day}.json").write_text('{"eur": {"inr": 90.0, "cad": %d.0}}' % day)
    all_days = rates.read_rate_documents(spark, str(tmp_path))
    two = rates.read_rate_documents(spark, str(tmp_path), [dt.date(2025, 3, 2), dt.date(2025, 3, 7), dt.date(2025, 4, 1)])
    spark.conf.set("spark.sql.files.openCostInBytes", 1 << 30)  # a partition for each file
    try:
        assert all_days.rdd.getNumPartitions() == 9 and two.rdd.getNumPartitions() == 2
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(r.rates["cad"] for r in two.collect()) == [2.0, 7.0]


def test_price_lists_from_catalogs_with_columns_in_any_order(spark, tmp_path):
    first, second = tmp_path / "in" / "shoes+bags" / "2025-03-01.csv", tmp_path / "in" / "01" / "2025-03-02.csv"
    for file in (first, second):
        file.parent.mkdir(parents=True)
    first.write_bytes('ProductName,ProductID,Price (INR),PrimaryColor\n"Bag ""L"",\r\nred\nlining",1,"900"\n\nShoe,2,NA,Blue\n,,5,\n'.encode())
    second.write_bytes('"PrimaryColor","Price (INR)","ProductID","ProductName"\n"Red"," 90.5 ","1","b"\n"Green","80","1","a"\n'.encode())
    (tmp_path / "rates").mkdir()
    (tmp_path / "rates" / "2025-03-01.json").write_text('{"eur": {"inr": 90.0, "cad": 1.5}}')
    (tmp_path / "rates" / "2025-01-01.json").write_text("not opened, as no catalog came on this day")
    lists = publish_price_lists(spark, str(tmp_path / "in"), str(tmp_path / "rates"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in lists.collect()) == [
        ("01", dt.date(2025, 3, 2), "1", "a", "Green", 80.0, None),
        ("shoes+bags", dt.date(2025, 3, 1), "1", 'Bag "L",\r\nred\nlining', "NA", 900.0, 15.0),
        ("shoes+bags", dt.date(2025, 3, 1), "2", "Shoe", "Blue", None, None)]
