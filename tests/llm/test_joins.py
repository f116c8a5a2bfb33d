"""Test that lookup joins return the same rows regardless of the join strategy chosen for their size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellerwatch.llm.joins import join_lookup, mark_candidates
from tests.llm.corpora import row_counts


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    marked_df = mark_candidates(spark.range(50_000), spark.range(5_000), 5_000)
    candidate_counts = dict(
        marked_df.where("candidate").groupBy(F.col("id") < 5_000).count().collect()
    )
    assert candidate_counts[True] == 5_000
    assert candidate_counts[False] < 45_000 / 50


def test_saturated_filter_skips_join_and_scan(spark, capsys):
    marked_df = mark_candidates(spark.range(100), spark.range(10**9), 10**9)
    assert marked_df.where("candidate").count() == 100
    marked_df.where(~F.col("candidate")).explain()
    assert "Range" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_with_skewed_key_matches_plain_join(spark, as_if_large, how):
    df = spark.range(300).select(
        "id", F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key")
    )
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "-id AS value")
    actual = row_counts(join_lookup(df, lookup_df, ["key"], how), "id", "key", "value")
    assert actual == Counter(
        map(
            tuple, df.join(lookup_df, "key", how).select("id", "key", "value").collect()
        )
    )
