"""Tests for encoding, boosting and model selection on synthetic data with a known signal."""

import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from panelcast.models.encoding import (
    CODES,
    EncodingSummary,
    InputEncoding,
    ColumnRoles,
    design_layout,
)
from panelcast.operators.relational import extend, create_local_dataframe

ROLES = ColumnRoles(
    ("absent", "noise", "signal"), ("kind", "region"), open_ended=("region",)
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build data whose label depends on ``signal`` and ``kind`` and is high for null ``signal``."""
    rng, rows = np.random.default_rng(6), []
    for i in range(900):
        signal = rng.uniform() if i % 7 else None
        kind = "ab"[i % 2]
        label = 1 + (3 if signal is None else 2 * signal) + (kind == "a")
        region = f"region_{i % 300}"
        rows.append((i, i % 3, region, kind, None, rng.normal(), signal, label))
    return create_local_dataframe(
        spark,
        rows,
        "id int, fold int, region string, kind string,"
        " absent double, noise double, signal double, label double",
    )


def test_codes_contain_bins_missing_indicators_and_category_ranks(spark):
    schema = "kind string, b double, a int, day date"
    train_df = create_local_dataframe(
        spark, [("y", 1.0, 5, None), ("x", None, 7, None)], schema
    )
    test_df = create_local_dataframe(
        spark, [("y", math.nan, None, None), ("z", 4.0, 1, None)], schema
    )
    roles = ColumnRoles.from_schema(train_df.schema, also_categorical=["a"])
    encoding = InputEncoding.fit(roles.pack(train_df, []), roles)
    codes = [
        row[CODES]
        for row in encoding.transform(roles.pack(train_df.union(test_df), [])).collect()
    ]
    assert (encoding.means, encoding.borders) == ((6, 1), ((6,), ()))
    assert encoding.sources == ["a", "b", "b", "a", "kind"]
    assert codes == [[0, 0, 0, 1, 2], [1, 0, 1, 2, 1], [0, 0, 1, 0, 2], [0, 0, 0, 0, 0]]
    layout = sorted(design_layout(spark, roles, encoding.categories).collect())
    assert [feature for _, feature in layout] == [
        "a",
        "b",
        "kind=x",
        "kind=y",
        "a=5",
        "a=7",
    ]


@pytest.mark.parametrize("n_regions", [200, 2_000])
def test_known_regions_get_unique_codes_and_unseen_regions_share_default(
    spark, n_regions
):
    roles = ColumnRoles(("x",), ("region",), open_ended=("region",))
    regions_df = spark.range(n_regions + 5).selectExpr(
        "id", "1 AS x", "'r' || id AS region"
    )
    packed_df = roles.pack(regions_df, ["id"])
    encoding = InputEncoding.fit(packed_df.filter(f"id < {n_regions}"), roles)
    codes = [
        tuple(row[CODES])
        for row in encoding.transform(packed_df).orderBy("id").collect()
    ]
    assert encoding.sources == ["x", "region"]
    assert (len(set(codes[:n_regions])), len(set(codes))) == (n_regions, n_regions + 1)


def test_encoding_excluding_fold_matches_fit_on_remaining_folds(planted):
    packed_df = ROLES.pack(planted, ["fold"])
    actual = EncodingSummary.of(packed_df, ROLES, "fold").encoding(without_fold=0)
    expected = InputEncoding.fit(packed_df.filter("fold != 0"), ROLES)
    assert (
        actual.means == pytest.approx(expected.means)
        and actual.flagged == expected.flagged
    )
    assert np.concatenate(actual.borders) == pytest.approx(
        np.concatenate(expected.borders)
    )
    assert (
        actual.categories == expected.categories
        and actual.categories.sizes["region"] == 200
    )
