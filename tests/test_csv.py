"""Reading raw purchase CSV files (contents made up for the test)."""

from collections import Counter

from shopscope import jobs
from shopscope.plans.publish import CSV_OPTIONS
from shopscope.sources.csv_io import scan_csv
from tests.rows import purchases

TEXT = '''Customer ID,Age,Gender,Item Purchased,Purchase Amount (USD),Review Rating,Size/Fit
1,30,Female,"Scarf, ""wool""",54,4.5,M
2,NA,Male,Cap,NULL,,L
3,41,,Hat,60,N/A,
4,41,"NA",Hat,$54,4.x,S
5,9999999999999999999,Male," two
lines ",54.00,4,S
6,,"","",+7,.5,"nan"
'''


def test_tokens_quotes_names_and_misfits(spark, tmp_path):
    (tmp_path / "part.csv").write_text(TEXT, encoding="utf-8")
    scan = scan_csv(spark, str(tmp_path))
    assert scan.rows.dtypes == [("customer_id", "bigint"), ("age", "bigint"), ("gender", "string"), ("item_purchased", "string"),
                                ("purchase_amount_usd", "bigint"), ("review_rating", "double"), ("size_fit", "string")]
    assert sorted(map(tuple, scan.rows.collect())) == [
        (1, 30, "Female", 'Scarf, "wool"', 54, 4.5, "M"), (2, None, "Male", "Cap", None, None, "L"),
        (3, 41, None, "Hat", 60, None, None), (6, None, None, None, 7, 0.5, None)]
    misfits = {r["record"]["customer_id"]: r for r in scan.misfits.collect()}
    assert {k: [(m["column_name"], m["value"]) for m in r["misfits"]] for k, r in misfits.items()} == {
        "4": [("purchase_amount_usd", "$54"), ("review_rating", "4.x")],
        "5": [("age", "9999999999999999999"), ("purchase_amount_usd", "54.00")]}
    assert misfits["5"]["record"]["item_purchased"] == " two\nlines " and misfits["4"]["file_name"].endswith("part.csv")
    assert {r["value"]: r["count"] for r in scan.report().collect()} == {"$54": 1, "4.x": 1, "9999999999999999999": 1, "54.00": 1}


def test_written_rows_come_back_equal(spark, tmp_path, caplog):
    texts = ["plain", 'a "quoted", word', " outer spaces ", "line\nbreak", "carriage\r\nreturn", "tab\t", "Café 🧢", "ends with \\", '"', "#", "x" * 20_000]
    rows = [dict(customer_id=i, item_purchased=t, color=None, review_rating=None if i % 2 else 4.5) for i, t in enumerate(texts * 2)]
    table = purchases(spark, rows)
    table.repartition(3).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/csv")
    back = jobs.scan_purchase_csv(spark, f"{tmp_path}/csv")
    assert back.dtypes == table.dtypes and Counter(back.collect()) == Counter(table.collect())
    assert "fit" not in caplog.text


def test_misfits_are_reported(spark, tmp_path, caplog):
    (tmp_path / "part.csv").write_text(TEXT, encoding="utf-8")
    assert jobs.scan_purchase_csv(spark, str(tmp_path)).count() == 4
    assert "1 values '$54' don't fit column purchase_amount_usd (bigint)" in caplog.text
