"""Tests for correlations merged from partial sums of partitions with different means."""

import numpy as np
import pytest

from panelcast.operators.correlations import compute_pairwise_correlations


def test_correlations_are_numerically_stable_without_materializing_input(spark):
    df = spark.range(0, 900, 1, 6).selectExpr(
        "1e9 + id AS far",
        "if(id < 400, NULL, 1e7 * (id div 150) + sin(id)) AS late",
        "if(id % 7 = 0, double('nan'), cos(id) - id / 900) AS wavy",
    )
    correlations_df = compute_pairwise_correlations(df, df.columns)
    pdf = df.toPandas()
    assert not correlations_df.inputFiles()
    pairs = correlations_df.collect()
    assert len(pairs) == 3
    for left_col, right_col, n_rows, correlation in pairs:
        complete_rows = pdf[[left_col, right_col]].dropna().to_numpy()
        assert n_rows == len(complete_rows)
        assert correlation == pytest.approx(
            np.corrcoef(complete_rows.T)[0, 1], abs=1e-9
        )
