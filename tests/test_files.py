"""File readers on hand-written deliveries with awkward values."""

import datetime as dt
import json

from starmart.sources.files import read_csv, read_json_lines

REVIEW_HEADER = "review_id,user_id,business_id,date,stars,useful,funny,cool,text,spark_partition,loaded_at\n"


def test_csv_keeps_quotes_breaks_blanks_and_null_versus_empty(spark, tmp_path):
    # Made-up review rows for the test.
    body = (
        '"r1","u1","b1","2019-01-05",5,1,0,0,"said ""great"", then\nleft\t ",7,2020-01-01T01:02:03.456789+00:00\n'
        '"r2",,"b2",,,0,0,-1,"",,2021-06-30T23:59:59.000001+00:00\n'
        '"r3","u3","b3"," 2019-01-05",3,2,2,2,,-1,2021-01-01T00:00:00.000000+00:00\n'
    )
    (tmp_path / "part-0.csv").write_text(REVIEW_HEADER + body, encoding="utf-8")
    rows = {r["review_id"]: r for r in read_csv(spark, str(tmp_path), "reviews").collect()}
    assert rows["r1"]["text"] == 'said "great", then\nleft\t '
    assert rows["r1"]["loaded_at"] == dt.datetime(2020, 1, 1, 1, 2, 3, 456789)
    assert rows["r2"]["text"] == "" and rows["r2"]["user_id"] is None and rows["r2"]["date"] is None
    assert rows["r2"]["cool"] == -1 and rows["r2"]["stars"] is None
    assert rows["r3"]["text"] is None and rows["r3"]["date"] == " 2019-01-05"


def test_json_lines_missing_fields_read_as_null(spark, tmp_path):
    # Made-up listings for the test.
    lines = [
        {"business_id": "b1", "name": "  Café № 1 - ", "address": "", "stars": 4.5, "review_count": 10,
         "is_open": 1, "categories": "Restaurants, Pizza"},
        {"business_id": "b1", "name": "  Café № 1 - ", "address": "", "stars": 4.5, "review_count": 10,
         "is_open": 1, "categories": "Restaurants, Pizza"},
        {"business_id": "b2", "city": None, "latitude": 0.0},
    ]
    (tmp_path / "part-0.json").write_text("\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n",
                                          encoding="utf-8")
    rows = read_json_lines(spark, str(tmp_path), "businesses").collect()
    assert len(rows) == 3
    first = rows[0]
    assert first["name"] == "  Café № 1 - " and first["address"] == "" and first["city"] is None
    b2 = [r for r in rows if r["business_id"] == "b2"][0]
    assert b2["latitude"] == 0.0 and b2["longitude"] is None and b2["categories"] is None


def test_json_lines_keep_very_long_lists_whole(spark, tmp_path):
    packed = ", ".join(f"2015-01-01 00:{m % 60:02d}:00" for m in range(8000)) + ", "
    rows = [{"business_id": "b1", "date": " " + packed}, {"business_id": "b2", "date": ""},
            {"business_id": "b3", "date": None}]
    (tmp_path / "part-0.json").write_text("\n".join(json.dumps(x) for x in rows) + "\n")
    got = {r["business_id"]: r["date"] for r in read_json_lines(spark, str(tmp_path), "checkins").collect()}
    assert got["b1"] == " " + packed and len(got["b1"]) > 100_000
    assert got["b2"] == "" and got["b3"] is None
