"""Drop-file validation against a brute-force Python check of the same lines."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

from lakekit.plans import feeds
from lakekit.session import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")


def brute_force(rows):
    files = defaultdict(dict)
    for r in rows:
        files[r["feed_file"]][r["line_no"]] = r["line"]
    out = {}
    for f, lines in files.items():
        header = lines.get(1)
        names = header.split(",") if header is not None else []
        idx = names.index("ListPrice") if "ListPrice" in names else None
        data = [lines[k] for k in sorted(lines) if k > 1 and lines[k] != ""]
        bad = 0
        for line in data:
            fields = next(csv.reader([line], quotechar='"', doublequote=True))
            v = fields[idx] if idx is not None and idx < len(fields) else None
            if v not in (None, "") and not NUMBER.match(v):
                bad += 1
        out[f] = [header, len(data), bad]
    content = {f: tuple(sorted(lines.items())) for f, lines in files.items()}
    for f in files:
        same = sorted(g for g in files if g != f and content[g] == content[f])
        out[f].append(same[0] if same else None)
    return {f: tuple(v) for f, v in out.items()}


def test_feed_file_validation_matches_brute_force(spark, data_root):
    for which in ("sf0.01", "odd"):
        d = str(data_root / which)
        got = {r["feed_file"]: (r["header"], r["data_rows"], r["bad_price_rows"], r["duplicate_of"])
               for r in feeds.feed_file_validation(spark, d).collect()}
        want = brute_force(read_table(spark, d, "feed_lines").collect())
        assert got == want


def test_feed_file_validation_small_cases(spark):
    import datetime as dt
    t = dt.datetime(2023, 1, 1)
    lines = [
        ("b.csv", t, 1, "ProductID,ProductName,Category,ListPrice"),
        ("b.csv", t, 2, '1,"Bike, ""Pro""",Road,"1,299.00"'),
        ("b.csv", t, 3, "2,Tube,Tires,n/a"),
        ("b.csv", t, 4, "3,Pump,Acc,"),
        ("b.csv", t, 5, ""),
        ("a.csv", t, 1, "ProductID,ProductName,Category,ListPrice"),
        ("a.csv", t, 2, '1,"Bike, ""Pro""",Road,"1,299.00"'),
        ("a.csv", t, 3, "2,Tube,Tires,n/a"),
        ("a.csv", t, 4, "3,Pump,Acc,"),
        ("a.csv", t, 5, ""),
        ("c.csv", t, 1, "ProductName,ProductID,ListPrice,Category,Color"),
        ("c.csv", t, 2, "Chain,4,12.5,Parts,"),
        ("c.csv", t, 3, "Bell,5,TBD,Acc,Red"),
        ("d.csv", t, 1, "ProductName,ProductID,ListPrice,Category,Color"),
    ]
    df = spark.createDataFrame(lines, "feed_file string, arrived_at timestamp, line_no int, line string")
    got = {r["feed_file"]: (r["header"], r["data_rows"], r["bad_price_rows"], r["duplicate_of"])
           for r in feeds.validate_feed_files(df).collect()}
    assert got == brute_force([dict(zip(["feed_file", "arrived_at", "line_no", "line"], x)) for x in lines])
    assert got["b.csv"] == ("ProductID,ProductName,Category,ListPrice", 3, 2, "a.csv")
    assert got["a.csv"][3] == "b.csv"
    assert got["c.csv"] == ("ProductName,ProductID,ListPrice,Category,Color", 2, 1, None)
    assert got["d.csv"][1:] == (0, 0, None)
