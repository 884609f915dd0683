"""End-to-end tests for the feature table and its job settings."""

import pytest

from panelcast.cli import main
from panelcast.domain import KEY
from panelcast.operators.relational import create_local_dataframe
from panelcast.plans import brands, descriptors
from panelcast.plans.features import FeatureSettings, build_features, feature_table
from panelcast.plans.features_sql import (
    FEATURE_TABLE_COMPAT,
    FEATURES_WITHOUT_COMPONENTS,
)
from panelcast.plans.training import encode_frames
from panelcast.sources import scratch
from panelcast.sources.inputs import TABLE_SCHEMAS, InputError, Inputs
from panelcast.sources.stored import StoredTable
from tests.support import assert_same_rows, parametrize_datasets, run_sql

pytestmark = pytest.mark.usefixtures("shared_features")


@parametrize_datasets("small", "messy")
def test_written_table_contains_all_features(spark, data_dir):
    features_df = feature_table(spark, data_dir)
    pca_cols = [column for column in features_df.columns if column.startswith("pca_")]
    assert "pca_brand_0" in pca_cols
    assert_same_rows(
        features_df.drop(*pca_cols), run_sql(FEATURES_WITHOUT_COMPONENTS, data_dir)
    )
    first_component_df = descriptors.region_pca(spark, data_dir).filter("component = 0")
    assert_same_rows(
        features_df.select("region", "pca_region_0").dropna().distinct(),
        first_component_df.selectExpr("region", "score AS pca_region_0"),
    )


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [
        (build_features, 3),
        (lambda inputs: brands.monthly_spread(inputs["sales_train"]), 2),
    ],
    ids=["features", "monthly_spread"],
)
def test_sales_scan_count_is_bounded(spark, small, job, n_scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class InstrumentedInputs(Inputs):
        def __getitem__(self, table):
            df = super().__getitem__(table)
            return (
                df.mapInArrow(count_rows, df.schema) if table == "sales_train" else df
            )

    job(InstrumentedInputs(spark, small)).write.format("noop").mode("overwrite").save()
    assert 0 < rows_read.value <= n_scans * Inputs(spark, small)["sales_train"].count()


def test_compat_flag_and_precomputed_inputs_leave_other_columns_unchanged(
    spark, messy, tmp_path
):
    main(["derive", messy, f"{tmp_path}/derived"])
    options = ["--compat", "--descriptors", "none", "--derived", f"{tmp_path}/derived"]
    main(["features", messy, f"{tmp_path}/features", *options])
    compat_cols = run_sql(FEATURE_TABLE_COMPAT, messy).drop(list(KEY)).column_names
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/features").read().drop(*compat_cols),
        run_sql(FEATURES_WITHOUT_COMPONENTS, messy).drop(compat_cols),
    )


def test_undeclared_categories_only_add_columns(spark, messy):
    settings = FeatureSettings(descriptors="none", all_categories=True)
    actual = build_features(Inputs(spark, messy), settings).toArrow()
    baseline = run_sql(FEATURES_WITHOUT_COMPONENTS, messy)
    assert_same_rows(actual.select(baseline.column_names), baseline)
    added_cols = actual.drop(baseline.column_names).column_names
    assert "hcps_priority_10" in added_cols
    assert sum(name.startswith("hcp_activity_cardiology__") for name in added_cols) == 2


def test_supplied_csv_files_override_computed_inputs(spark, messy, tmp_path):
    (tmp_path / "exp_fit.csv").write_text("rate,brand\n0.5,brand_1\n")
    (tmp_path / "month_brand_stats.csv").write_text(
        "brand,month,p. 90\nbrand_1,2020-01,7\n"
    )
    settings = FeatureSettings(descriptors="none", derived_dir=str(tmp_path))
    features_df = build_features(Inputs(spark, messy), settings)
    supplied_df = (
        features_df.filter("month = '2020-01'")
        .select("brand", "rate", "`p. 90`")
        .distinct()
    )
    assert sorted(map(tuple, supplied_df.collect())) == [
        ("brand_1", 0.5, 7),
        ("brand_2", None, None),
    ]
    assert "exp_fit_a" not in features_df.columns


def write_regional_files(folder, extra_header: str, *values: str) -> FeatureSettings:
    lines = [
        f"{region},9,3,1,2,{value}"
        for region, value in zip(("north", "region_2"), values)
    ]
    header = f"region,population,area,pci16,pci18,{extra_header}"
    (folder / "regions.csv").write_text("\n".join([header, *lines]))
    (folder / "regions_hcps.csv").write_text(
        ",".join(TABLE_SCHEMAS["regions_hcps"]) + "\n"
    )
    return FeatureSettings(descriptors="none", regional_dir=str(folder))


def test_undeclared_columns_are_inferred_as_numeric_or_categorical(
    spark, messy, tmp_path
):
    settings = write_regional_files(tmp_path, "beds,share,code", "7,NaN,12", ",2,3d")
    features_df = build_features(Inputs(spark, messy), settings)
    extra_df = (
        features_df.select("region", "beds", "share", "code")
        .dropna(subset="code")
        .distinct()
    )
    assert [dtype for _, dtype in extra_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert sorted(extra_df.collect()) == [
        ("north", 7, None, "12"),
        ("region_2", None, 2.0, "3d"),
    ]
    encoded_df = encode_frames(
        Inputs(spark, messy), features_df, ["code"], f"{tmp_path}/design"
    )
    indices = dict(encoded_df.select("code", "code_index").distinct().collect())
    assert indices == {"3d": 0, None: 1, "12": None}
    layout_df = StoredTable(spark, f"{tmp_path}/design/layout").read()
    assert {"beds", "share", "code=3d"} <= {row.feature for row in layout_df.collect()}


@pytest.mark.parametrize("name", ["label", "brand_3"])
def test_rejects_undeclared_column_with_conflicting_name(spark, messy, tmp_path, name):
    with pytest.raises(InputError, match=f"taken: .'{name}'"):
        build_features(Inputs(spark, messy), write_regional_files(tmp_path, name, "1"))


def test_rejects_supplied_table_with_duplicate_keys(spark, messy, tmp_path):
    duplicates_df = create_local_dataframe(
        spark, [("brand_1", 1.0)] * 2, "brand string, rate double"
    )
    StoredTable(spark, f"{tmp_path}/exp_fit").replace(duplicates_df)
    settings = FeatureSettings(descriptors="none", derived_dir=str(tmp_path))
    with pytest.raises(InputError, match="several rows for one brand"):
        build_features(Inputs(spark, messy), settings)


def test_encode_frames_does_not_materialize_numeric_columns(
    spark, messy, tmp_path, monkeypatch
):
    features_df = build_features(
        Inputs(spark, messy), FeatureSettings(descriptors="none")
    )
    original_write = scratch._write
    materialized_cols = set()

    def spy_write(df, path):
        materialized_cols.update(df.columns)
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", spy_write)
    encoded_df = encode_frames(
        Inputs(spark, messy), features_df, ["density"], str(tmp_path)
    )
    assert not encoded_df.filter("array_contains(numeric_values, density)").isEmpty()
    assert materialized_cols and not materialized_cols & {"density", "numeric_values"}
