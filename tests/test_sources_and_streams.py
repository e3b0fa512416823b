"""Column-major JSON, CSV and Parquet round trips, corrections and streams.

All listings, documents and corrections here are made up for the tests.
"""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from abode.operators.fixes import apply_fixes
from abode.schema import LISTING_FIXES_SCHEMA, LISTINGS_SCHEMA
from abode.sources.files import csv_schema, load_table, read_csv, save_table, write_csv
from abode.streaming.fixes import corrected_listings, merge_stream
from abode.verify import compare


def scratch():
    return tempfile.mkdtemp(prefix="abode-test-")


def doc(obj):
    return json.dumps(obj)


# The features column lists its keys in the other order on purpose.
GOOD = doc({"listing_id": {"4": 101, "10": 102}, "price": {"4": "2400", "10": 3100},
            "features": {"10": ["Doorman", "Pre-War", None], "4": []}, "bathrooms": {"4": 1.5},
            "description": {"4": "  Sunny, \"quiet\"\nflat ", "10": "Ünïcode"}})
DOCS = [
    (1, "a.json", datetime(2024, 4, 1, 9), GOOD),
    (2, "a.json", datetime(2024, 4, 3, 9), GOOD),  # the same file delivered again
    (3, "b.json", datetime(2024, 4, 2, 9), GOOD[:40]),  # cut off
    (4, "c.json", datetime(2024, 4, 2, 9), doc({"listing_id": [1, 2]})),
    (5, "d.json", datetime(2024, 4, 2, 9), doc({"price": {"1": 5}})),
    (6, "e.json", datetime(2024, 4, 2, 9), doc({"listing_id": {"7": "x7"}, "bedrooms": {"7": 2.5},
                                                 "photos": {"7": "not a list"}})),
]


def test_csv_round_trip_keeps_text_and_nulls(spark, small_root):
    # Made-up rows with awkward text: quotes, commas, line breaks, tabs, blanks.
    rows = [
        (1, "k1", 1.0, 1, 100, 40.7, -73.9, "m", "b", "2024-4-1 1:1:1", ["A", None], [], 'a, "b"\n\tc ', "", None, "low"),
        (1, "k1", 1.0, 1, 100, 40.7, -73.9, "m", "b", "2024-4-1 1:1:1", ["A", None], [], 'a, "b"\n\tc ', "", None, "low"),
        (2, "k2", None, None, None, None, None, "m", "0", None, None, ["p"], "Ñandú ", " x", "", None),
    ]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    path = os.path.join(scratch(), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, csv_schema(LISTINGS_SCHEMA))
    expected = df.select(*[F.to_json(c).alias(c) if c in ("features", "photos") else F.col(c) for c in df.columns])
    assert not compare(back.toPandas(), expected.toPandas())


def test_parquet_round_trip(spark, small_root):
    df = spark.read.schema(LISTINGS_SCHEMA).parquet(os.path.join(small_root, "listings.parquet"))
    path = os.path.join(scratch(), "t")
    save_table(df, path)
    back = load_table(spark, path, LISTINGS_SCHEMA)
    assert back.schema == df.schema and not compare(back.toPandas(), df.toPandas())


LIST = [(1, "r1", 1.0, 1, 1000, 40.7, -73.9, "m", "b", "2024-04-01 00:00:00", ["a"], [], "", "", "", "low"),
        (2, "r2", 2.0, 2, 2000, 40.7, -73.9, "m", "b", "2024-04-01 00:00:00", ["b"], [], "", "", "", "high")]


def fix(i, lid, ts, price=None, bedrooms=None, bathrooms=None, features=None):
    return (i, lid, datetime(2024, 5, ts), price, bedrooms, bathrooms, features, "ops")


FIXES = [
    fix(10, 1, 5, price=1100),
    fix(11, 1, 3, price=900, bedrooms=3),   # older: loses price, wins bedrooms
    fix(12, 1, 5, price=1200),              # ties on time, larger id wins
    fix(12, 1, 5, price=1200),              # repeated row counts once
    fix(13, 1, 6, features=[]),             # an empty list is a value
    fix(14, 1, 7),                          # changes nothing, still counted
    fix(15, 99, 1, price=5),                # unknown listing adds no row
]


def expected_fixed():
    return {1: (1200, 3, 1.0, [], 5), 2: (2000, 2, 2.0, ["b"], 0)}


def test_apply_fixes(spark):
    lst = spark.createDataFrame(LIST, LISTINGS_SCHEMA)
    fx = spark.createDataFrame(FIXES, LISTING_FIXES_SCHEMA)
    got = {r.listing_id: (r.price, r.bedrooms, r.bathrooms, r.features, r.fixes_applied)
           for r in apply_fixes(lst, fx).collect()}
    assert got == expected_fixed()


def test_fix_stream_with_late_batches_and_restart(spark):
    src, out = scratch(), scratch()
    lst = spark.createDataFrame(LIST, LISTINGS_SCHEMA)
    # Newest corrections arrive first, older ones later, in separate files.
    for n, part in enumerate([FIXES[4:], FIXES[:2], FIXES[2:4]]):
        spark.createDataFrame(part, LISTING_FIXES_SCHEMA).coalesce(1).write.parquet(f"{src}/part{n}")
        for f in os.listdir(f"{src}/part{n}"):
            if f.endswith(".parquet"):
                os.replace(f"{src}/part{n}/{f}", f"{src}/fix{n}.parquet")
        merge_stream(spark, src, out, max_files=1)  # run, stop, resume with the next file
    merge_stream(spark, src, out, max_files=1)
    got = {r.listing_id: (r.price, r.bedrooms, r.bathrooms, r.features, r.fixes_applied)
           for r in corrected_listings(spark, lst, out).collect()}
    assert got == expected_fixed()


def test_json_stream_reads_a_folder_table_like_a_file(spark, small_root, tmp_path):
    from abode.streaming.listing_json import stream_listing_json

    table = spark.read.parquet(f"{small_root}/listing_json.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/in/listing_json.parquet")
    one = stream_listing_json(spark, small_root, f"{tmp_path}/one")
    many = stream_listing_json(spark, f"{tmp_path}/in", f"{tmp_path}/many")
    assert one.count() == many.count() > 0 and one.exceptAll(many).count() == 0


def test_posting_time_allows_no_line_break(spark):
    from pyspark.sql import functions as F

    from abode.functions import parse_timestamp

    row = spark.createDataFrame([("2024-04-01 00:00:00\n", "2024-04-01 00:00:00")], "a string, b string")
    got = row.select(parse_timestamp(F.col("a")).alias("a"), parse_timestamp(F.col("b")).alias("b")).first()
    assert got.a is None and got.b is not None
