"""Property and edge tests of the column rules against plain-Python statements of them."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelmix.functions import CHANNEL_ALIASES, SPACE_SEPARATORS, normalize_utm, utm_channel
from channelmix.operators import quality, staging
from golden_case import META, META_DDL

ALIAS_CHANNEL = {name: channel for channel, names in CHANNEL_ALIASES.items() for name in names}


def expected_channel(raw: str | None) -> tuple[str | None, str]:
    """The mapping rule in plain Python: strip space separators, lower-case, exact match."""
    if raw is None:
        return None, "organic"
    normalized = raw.strip(SPACE_SEPARATORS).lower()
    return normalized, ALIAS_CHANNEL.get(normalized, "other")


# Made-up UTM values for the test: aliases in mixed case with Unicode spaces and tabs around them.
pieces = st.sampled_from([*ALIAS_CHANNEL, "tiktok", "none", "(direct)", "e-mail", "FaceBook", "GOOGLE", ""])
padding = st.text(alphabet=list(SPACE_SEPARATORS) + ["\t"], max_size=3)
utm_values = st.one_of(st.none(), st.builds(lambda a, b, c: a + b + c, padding, pieces, padding))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(utm_values, min_size=1, max_size=40))
def test_utm_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    got = (
        df.select("u", normalize_utm("u").alias("n"))
        .select("u", "n", utm_channel(F.col("n")).alias("c"))
        .collect()
    )
    assert [(r["n"], r["c"]) for r in got] == [expected_channel(v) for v in values]


def test_a_date_start_that_is_not_a_date_fails_staging(spark):
    raw = spark.createDataFrame([("2026-13-01", *META[0][1:])], META_DDL)
    with pytest.raises(PySparkException, match="date_start"):
        staging.stage_meta(raw).collect()


def test_order_ids_compare_exactly(spark):
    # Made-up order IDs for the test: leading zeros, case and a trailing space all differ.
    ids = ["007", "7", "7 ", "o7", "O7", "O7", "007"]
    df = spark.createDataFrame([(i, "C1") for i in ids], "order_id string, customer_id string")
    got = {(r["order_id"], r["n"]) for r in quality.check_order_keys(df).collect()}
    assert got == {("007", 2), ("O7", 2)}
