"""The feature recipe agrees with the standalone jobs computing the same columns."""

import math

from abode.plans import columns


def rows_by_id(df, cols):
    return {r["listing_id"]: tuple(r[c] for c in cols) for r in df.select("listing_id", *cols).collect()}


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or math.isclose(a, b, rel_tol=1e-9)


def test_profile_report_sections_match_their_jobs(spark, small_root):
    from abode.plans import profiling

    report = {(r.section, r.item, r.stat): r.value for r in profiling.listing_profile_report(spark, small_root).collect()}
    for r in profiling.class_frequency(spark, small_root).collect():
        assert same(report[("class_frequency", r.interest_level, "share")], r.share)
    for r in profiling.describe_numeric(spark, small_root).collect():
        assert same(report[("describe_numeric", r.column_name, "p50")], r.p50)
    for r in profiling.top_tags(spark, small_root).collect():
        assert report[("top_tags", r.tag, "rank")] == r.rank
    for r in profiling.class_means(spark, small_root).collect():
        assert same(report[("class_means", r.interest_level, "mean_price")], r.mean_price)
