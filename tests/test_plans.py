"""Physical plans: no Python in preparation and profiling, pruned scans, partial group limits."""

import os

import pytest

from svmframe.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapCoGroupsIn", "FlatMapGroupsIn")


@pytest.fixture()
def plan_of(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def plan(name):
        df = getattr(jobs, name)(spark, base)
        return df._jdf.queryExecution().executedPlan().toString()

    yield plan
    spark.conf.set("spark.sql.adaptive.enabled", previous)


@pytest.mark.parametrize(
    "name",
    [
        "zeros_total",
        "zeros_per_row",
        "zeros_per_column",
        "max_abs_fit",
        "max_abs_scale",
        "table_shape",
        "balanced_sample",
        "truncate_features",
        "duplicate_vectors",
        "ingest_feed_lines",
        "daily_feed_profile",
        "metrics_by_run",
        "read_dense_csv",
        "read_sparse_csv",
        "export_libsvm",
    ],
)
def test_no_python_in_preparation_and_profiling(plan_of, name):
    plan = plan_of(name)
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(plan_of):
    scans = [line for line in plan_of("zeros_total").split("\n") if "FileScan" in line]
    assert scans and all("ReadSchema: struct<size:int,vals:array<double>>" in line for line in scans)
    scans = [line for line in plan_of("metrics_by_run").split("\n") if "FileScan" in line]
    assert scans and all("row_id" not in line.split("ReadSchema")[1] for line in scans)


def test_per_class_and_per_query_limits_run_before_the_shuffle(plan_of):
    assert "WindowGroupLimit" in plan_of("balanced_sample")
    knn = plan_of("knn_evaluate")
    assert "WindowGroupLimit" in knn and "CartesianProduct" in knn and "MapInArrow" in knn


def test_scaling_shuffles_rows_once_and_before_they_are_cells(plan_of):
    deals = [line for line in plan_of("max_abs_scale").split("\n") if "Exchange hashpartitioning(row_id" in line]
    assert len(deals) == 1 and "label" not in deals[0]


def test_row_positions_do_not_parse_lines_again(plan_of):
    scans = [line for line in plan_of("with_row_index").split("\n") if "FileScan" in line]
    assert scans and all("line:string" not in line for line in scans)


def test_study_sample_parses_only_chosen_lines(plan_of):
    assert "LeftSemi" in plan_of("prepare_knn_sample")


def test_first_rows_is_a_top_k(plan_of):
    assert "TakeOrderedAndProject" in plan_of("first_rows")


@pytest.mark.parametrize("name", ["metrics_by_run", "classification_report", "confusion_matrix", "weighted_f1"])
def test_metrics_scan_the_predictions_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_confusion_by_day_joins_neighbours_once(plan_of):
    assert plan_of("knn_confusion_by_day").count("CartesianProduct") == 1


@pytest.mark.parametrize("name", ["distances_to_row", "nearest_to_row"])
def test_one_row_distances_only_scan_the_table(plan_of, name):
    plan = plan_of(name)
    assert "hashpartitioning" not in plan and not any(node in plan for node in PYTHON_NODES)
