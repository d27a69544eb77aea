"""Scalar cleaning rules: keys, suppressed numbers, keywords and headers."""

import pytest
from pyspark.sql import functions as F


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_columns_and_canonical_key(spark):
    from snapshot_panel.schema import KEY_ALIASES
    from snapshot_panel.sources.landed import HeaderCollision, SchemaDrift, canonical_key, normalize_columns

    df = spark.createDataFrame([("7001", "x"), (None, "y")], "`CMS Certification Number (CCN)` string, `Provider Name` string")
    assert normalize_columns(df).columns == ["cms_certification_number_ccn", "provider_name"]
    rows = canonical_key(df, KEY_ALIASES).collect()
    assert [(r.ccn, r.provider_name) for r in rows] == [("007001", "x")]
    clash = spark.createDataFrame([("a", "b")], "`A-B` string, `A B` string")
    with pytest.raises(HeaderCollision, match="A-B"):
        normalize_columns(clash)
    with pytest.raises(SchemaDrift):
        canonical_key(spark.createDataFrame([("a",)], "name string"), KEY_ALIASES)
