"""Tests for the generic DataFrame operators, using data small enough to verify by hand or with NumPy."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.functions.sql import literal
from panelcast.operators.categories import CategoryIndex
from panelcast.operators.columns import Standardizer
from panelcast.operators.correlations import compute_pairwise_correlations
from panelcast.operators.crosstab import (
    CrossTab,
    DiscoveredCrossTabs,
    Measure,
    cross_tabulate,
)
from panelcast.operators.folds import (
    fold_rotations,
    with_balanced_folds,
    with_hashed_folds,
)
from panelcast.operators.growth import fit_least_squares_growth
from panelcast.operators.joins import attach
from panelcast.operators.lags import with_calendar_lags, with_lags
from panelcast.operators.moments import moment_exprs, merge_moments
from panelcast.operators.ordering import with_prefix_sums, with_positions
from panelcast.operators.peers import compute_peer_statistics
from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.relational import aggregate, extend, create_local_dataframe
from panelcast.session import session_defaults
from tests.support import assert_same_rows, records


def collect_column(df, column, order_by):
    return [row[column] for row in records(df.orderBy(order_by))]


def assign_folds_greedily(sizes, n_folds):
    fold_sizes = [0] * n_folds
    for size in sizes:
        fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold] += size
        yield fold


def test_literals_and_column_names_round_trip_through_sql(spark):
    values = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "é\n",
        "",
        0.1,
        1e-300,
        -math.inf,
        7,
        True,
        None,
    ]
    exprs = {f"no. `{i}`": literal(value) for i, value in enumerate(values)}
    row = extend(spark.range(1), **exprs).drop("id").first()
    assert row.asDict() == dict(zip(exprs, values))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 500 END AS key"
    df = spark.range(12_000, numPartitions=5).selectExpr(key_expr, "id")
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS payload")
    actual = attach(df, lookup_df, ["key"], how, broadcast_rows=10)
    assert_same_rows(actual, df.join(lookup_df, "key", how))


def test_positions_match_row_number_across_partitions(spark):
    df = spark.range(5_000).selectExpr(
        "if(id % 10 = 0, 'few', 'many') AS g", "-id AS at"
    )
    expected = extend(df, position="row_number() OVER (PARTITION BY g ORDER BY at) - 1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(with_positions(df, ["g"], ["at"]), expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("resolvable_rows", [2, 1_000_000])
def test_exact_quantiles_match_numpy(spark, resolvable_rows):
    noise = np.random.default_rng(1).normal
    groups = {
        "single": np.array([4.0]),
        "signed": noise(size=3_001) * 1e3,
        "mostly_zero": np.concatenate([np.zeros(2_000), noise(size=900)]),
        "narrow": 1e9 + noise(size=4_000) * 1e-4,
        "vast": np.exp(noise(size=500) * 100),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    probabilities = [
        Fraction(0),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(29, 30),
        Fraction(1),
    ]
    df = create_local_dataframe(spark, rows, "g string, v double")
    actual = exact_quantiles(
        df, ["g"], "v", probabilities, resolvable_rows=resolvable_rows
    )
    expected = [
        {
            "g": name,
            "quantiles": np.quantile(values, list(map(float, probabilities))).tolist(),
        }
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected, relative=1e-13, absolute=0)


@pytest.mark.parametrize("resolvable_rows", [500, 1_000_000])
def test_exact_quantiles_with_moments_match_numpy(spark, resolvable_rows):
    noise = np.random.default_rng(2).normal
    groups = {
        "single": np.array([4.0]),
        "constant": np.full(700, 0.1),
        "signed": 50 + noise(size=3_001) * 1e3,
        "mostly_zero": np.concatenate([np.zeros(2_000), 1 + noise(size=900)]),
        "around_a_border": 2**20 + noise(size=4_000) * 10,
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "g string, v double")
    actual = exact_quantiles(
        df,
        ["g"],
        "v",
        [Fraction(1, 2)],
        resolvable_rows=resolvable_rows,
        with_moments=True,
    )
    expected = [
        {
            "g": name,
            "quantiles": [np.median(values)],
            "n_values": len(values),
            "mean": values.mean(),
            "variance": values.var() if np.ptp(values) else 0.0,
            "lowest": values.min(),
            "highest": values.max(),
            "total": values.sum(),
        }
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected, absolute=0)


def test_peer_statistics_preserve_ties_and_small_values(spark):
    values = [("a", 1e20), ("b", 1.0), ("b", 3.0), ("c", 1.0), ("d", None)]
    df = create_local_dataframe(
        spark, [(1, *pair) for pair in values], "g int, member string, v double"
    )
    peer_stats = compute_peer_statistics(df, ["g"], "member", "v")
    assert collect_column(peer_stats, "n_other", "member") == [3, 2, 3, 4]
    assert collect_column(peer_stats, "other_total", "member") == [
        5.0,
        1e20,
        1e20,
        1e20,
    ]
    assert collect_column(peer_stats, "other_min", "member") == [1.0] * 4
    assert collect_column(peer_stats, "other_max", "member") == [3.0, 1e20, 1e20, 1e20]


def test_row_lags_skip_missing_months_but_calendar_lags_do_not(spark):
    rows = [("s", "2020-02", 4), ("s", "2019-11", 1), ("s", "2019-12", 2)]
    df = create_local_dataframe(spark, rows, "series string, month string, v int")
    row_lags = with_lags(df, ["series"], "month", ["v"], 2)
    calendar_lags = with_calendar_lags(df, ["series"], "month", ["v"], 2)
    assert collect_column(row_lags, "v_lag_1", "month") == [None, 1, 2]
    assert collect_column(calendar_lags, "v_lag_1", "month") == [None, 1, None]
    assert collect_column(calendar_lags, "v_lag_2", "month") == [None, None, 2]


def test_crosstab_truncates_only_after_summing(spark):
    rows = [
        (1, "a", 1.5),
        (1, "a", 1.25),
        (2, "a", -1.75),
        (3, None, 9.0),
        *[(4, "a", 0.1)] * 10,
    ]
    crosstab = CrossTab("sum_", "kind", Measure.TRUNCATED_SUM, "v", ("a", "b"))
    actual = cross_tabulate(
        create_local_dataframe(spark, rows, "k int, kind string, v double"),
        ["k"],
        [crosstab],
    )
    assert collect_column(actual, "sum_a", "k") == [2, -1, None, 1]
    assert collect_column(actual, "sum_b", "k") == [0, 0, None, 0]


def test_crosstab_pivots_over_a_thousand_categories(spark):
    df = spark.range(20_000).selectExpr(
        "id % 7 AS k", "id * id % 2003 AS kind", "id % 3 AS who"
    )
    crosstab = CrossTab("n_", "kind", Measure.DISTINCT, "who", ())
    actual = DiscoveredCrossTabs.of(df, ["k"], [crosstab]).wide()
    expected = df.toPandas().groupby(["k", "kind"]).who.nunique().unstack(fill_value=0)
    assert len(expected.columns) > 1_000
    assert_same_rows(actual, expected.add_prefix("n_").reset_index().to_dict("records"))


def test_crosstab_report_has_no_cardinality_limit(spark):
    df = spark.range(12_000).selectExpr("id % 2 AS k", "id")
    crosstab = CrossTab("n_", "id", Measure.SUM, "id", ())
    report = DiscoveredCrossTabs.of(df, ["k"], [crosstab]).report()
    assert sorted(report.collect()) == sorted(
        (f"n_{n}", 2, int(n > 0), n) for n in range(12_000)
    )


def test_merge_moments_preserves_precision_with_large_mean(spark):
    df = spark.range(500).selectExpr(
        "id % 2 AS g", "id % 14 AS part", "1e8 + id % 11 AS v"
    )
    partial_moments = aggregate(df, ["g", "part"], **moment_exprs("v"))
    assert_same_rows(
        merge_moments(partial_moments, ["g"]),
        aggregate(df, ["g"], **moment_exprs("v")),
        1e-8,
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1e9, 5.0, 1.0),
        (1e9 + 1, 3.0, 1.0),
        (1e9 + 2, 1.0, math.inf),
        (1e9 + 9, None, 2.0),
    ]
    df = create_local_dataframe(
        spark, rows, "a double, b double, c double"
    ).repartition(2)
    actual = [
        row[2:]
        for row in sorted(compute_pairwise_correlations(df, ["c", "b", "a"]).collect())
    ]
    corr_ac = np.corrcoef([0, 1, 9], [1, 1, 2])[0, 1]
    assert actual == [(3, pytest.approx(-1)), (3, pytest.approx(corr_ac)), (2, None)]


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=8),
    st.integers(1, 7),
)
def test_fold_rotations_match_greedy_assignment(histogram, n_folds):
    size_counts = sorted(histogram.items(), reverse=True)
    assignments = [
        folds[(rank - start) % len(folds)]
        for _, start, end, folds in fold_rotations(size_counts, n_folds)
        for rank in range(start, end)
    ]
    sizes = [size for size, count in size_counts for _ in range(count)]
    assert assignments == list(assign_folds_greedily(sizes, n_folds))


def test_balanced_folds_assign_largest_group_first(spark):
    groups = create_local_dataframe(
        spark, zip("abcdef", [1, 1, 2, 3, 4, 5]), "name string, size bigint"
    )
    assert collect_column(
        with_balanced_folds(groups, "name", "size"), "fold", "name"
    ) == [4, 4, 3, 2, 1, 0]


def test_hashed_folds_are_uniform_and_stable_when_groups_are_added(spark):
    groups = spark.range(10_000).selectExpr("concat('region_', id) AS name", "id")
    folds = collect_column(with_hashed_folds(groups, "name"), "fold", "id")
    assert (
        collect_column(with_hashed_folds(groups.where("id < 50"), "name"), "fold", "id")
        == folds[:50]
    )
    assert np.abs(np.bincount(folds) - 2_000).max() <= 200


@pytest.mark.parametrize("max_listed", [2, 256])
def test_category_encoding_is_identical_for_list_and_lookup_table(
    spark, tmp_path, max_listed
):
    schema = "n int, size int, flag boolean"
    train_df = create_local_dataframe(
        spark, [(0, 2, True), (1, 10, True), (2, None, False)], schema
    )
    index = CategoryIndex.fit(train_df, ["size", "flag"], max_listed)
    index = CategoryIndex.load(
        spark, f"{tmp_path}/index", index.save(f"{tmp_path}/index")
    )
    encoded_df = index.with_slots(
        train_df.union(create_local_dataframe(spark, [(3, 7, None)], schema))
    )
    assert collect_column(encoded_df, "size_slot", "n") == [1, 0, 2, None]
    assert collect_column(encoded_df, "flag_slot", "n") == [4, 4, 3, None]
    categories = collect_column(index.indicators(spark), "category", "slot")
    assert categories == ["10", "2", "missing", "false", "true"]


def test_saved_standardizer_transforms_new_rows(spark, tmp_path):
    schema = "varied double, flat double, absent double"
    train_rows = [
        (0.0, 0.1, None),
        (4.0, 0.1, None),
        (None, 0.1, None),
        (math.nan, None, None),
    ]
    standardizer = Standardizer.fit(
        create_local_dataframe(spark, train_rows, schema), ["varied", "flat", "absent"]
    )
    standardizer.save(spark, str(tmp_path))
    new_df = create_local_dataframe(spark, [(4.0, 1.1, 5.0)], schema)
    z_scores = Standardizer.load(spark, str(tmp_path)).transform(new_df)
    assert_same_rows(z_scores, [{"varied": math.sqrt(2), "flat": 1.0, "absent": 0.0}])


def test_growth_fit_reaches_global_minimum(spark):
    rng = np.random.default_rng(5)
    series = {
        "exact": (np.arange(20), 3 * np.exp(0.07 * np.arange(20))),
        "too_steep": (np.arange(6), 10.0 ** np.arange(6)),
        "two_dips": (np.arange(50), np.array([100, *[1] * 48, 101.0])),
    }
    for i in range(40):
        t = np.unique([0, 1, 59, *rng.integers(0, 60, size=i)])
        series[f"wild_{i}"] = (t, np.exp(2 * rng.normal(size=len(t))))
    rows = [
        (name, f"{2019 + month // 12}-{month % 12 + 1:02d}", value)
        for name, (t, y) in series.items()
        for month, value in zip(t, y)
    ]
    rows += [
        ("short", "2020-01", 1.0),
        ("short", "2020-02", 2.0),
        ("short", "2020-03", -1.0),
    ]
    df = create_local_dataframe(spark, rows, "name string, month string, y double")
    fits = {
        row.name: row
        for row in fit_least_squares_growth(df, ["name"], "month", "y").collect()
    }
    assert tuple(fits["short"]) == ("short", 2, None, None, None)
    for name, (t, y) in series.items():
        basis = np.exp(np.outer(np.linspace(-0.5, 0.5, 4_001), t))
        curves = basis * (basis @ y / np.square(basis).sum(axis=1))[:, None]
        squared_error = np.square(y - fits[name].a * np.exp(fits[name].b * t)).sum()
        assert fits[name].squared_error == pytest.approx(
            squared_error, rel=1e-12, abs=1e-9
        )
        assert squared_error <= np.square(y - curves).sum(axis=1).min() + 1e-12 * (
            y @ y
        )


def test_prefix_sums_match_window_sum_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "least(id % 10, 2) AS key", "hash(id) AS rank"
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_prefix_sums(df, ["key"], ["rank"], before="2 * id")
    window = "PARTITION BY key ORDER BY rank"
    assert_same_rows(
        actual, df.selectExpr("*", f"sum(2 * id) OVER ({window}) - 2 * id AS before")
    )
