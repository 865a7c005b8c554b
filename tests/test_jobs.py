"""End-to-end tests for the weekly jobs, from source CSV files to stored tables, using small models."""

import datetime as dt
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from stayline import cli
from stayline.models.learners import BoostedTrees
from stayline.models.preparation import CALENDAR_SPEC
from stayline.models.search import Search
from stayline.operators.calendar import DateWindow, InvalidDatesError
from stayline.plans import data_job, loading, monitoring, scoring, training
from stayline.plans.control import FLAGS, NOTICES_TABLE, Warehouse
from stayline.plans.feature_tables import (
    LISTENING_STAGE,
    MERGED_TABLE,
    read_labelled_matrix,
)
from stayline.plans.settings import Settings, Sources
from stayline.queries import features_sql, preparation_sql
from stayline.schemas import (
    LISTENING_MEASURES,
    MODEL_FEATURES,
    NEW_PERIOD_TABLES,
    PAYMENT_MEASURES,
    UPLOADS,
)
from stayline.sources.csv_files import SourceError, write_csv
from stayline.sources.store import Store
from stayline.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, column

FAST_SETTINGS = Settings(
    recipe=CALENDAR_SPEC,
    learner=BoostedTrees(n_estimators=2, max_depth=1),
    search=Search(
        {"n_estimators": (1, 2), "max_depth": (1,), "min_leaf_rows": (5,)}, trials=2
    ),
)


@pytest.fixture(scope="module")
def location(spark, sources, tmp_path_factory):
    """Run the model job and return the path of the resulting warehouse."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    training.run_model_job(spark, sources, warehouse_dir, FAST_SETTINGS)
    return warehouse_dir


def list_feature_files(location: str) -> set[Path]:
    return set(Path(location, "features").rglob("*.parquet"))


def test_model_job_writes_feature_matrix_and_registers_model(spark, tables, location):
    warehouse = Warehouse(spark, location)
    assert_matches_sql(
        read_labelled_matrix(warehouse.features),
        preparation_sql.MODEL_MATRIX_WITH_DATES,
        tables,
    )
    logged_names = column(
        warehouse.models.runs().filter("model_version = 1 AND status = 'finished'"),
        "name",
    )
    assert {
        "max_depth",
        "test_accuracy",
        "precision",
        "recall",
        "tn",
        "fp",
        "fn",
        "tp",
    } <= set(logged_names)
    assert "model job" in column(warehouse.control.read(NOTICES_TABLE), "job")


def test_rerun_does_not_rewrite_feature_tables(spark, sources, location, capsys):
    files_before = list_feature_files(location)
    cli.main(["data", "--store", location, "--history", sources.history])
    assert (
        capsys.readouterr().out.count("kept") == 10
        and list_feature_files(location) == files_before
    )


def test_inference_scores_given_source_files(
    spark, tables, sources, location, tmp_path
):
    predictions_df = scoring.run_inference_job(spark, sources, location, version=1)
    assert_matches_sql(
        predictions_df.select("msno", *MODEL_FEATURES),
        preparation_sql.INFERENCE_MATRIX,
        tables,
    )
    assert all(
        0 <= row.prob_churn <= 1 and row.churn == (row.prob_churn > 0.5)
        for row in predictions_df.collect()
    )

    for name in NEW_PERIOD_TABLES:
        write_csv(
            read_table(spark, tables, name).filter("msno = 'blank'"),
            str(tmp_path / name),
        )
    next_sources = Sources(new_period=str(tmp_path))
    assert column(
        scoring.run_inference_job(spark, next_sources, location, version=1), "msno"
    ) == ["blank"]

    assert_same_rows(
        scoring.run_inference_job(spark, sources, location, version=1), predictions_df
    )
    assert len(list(Path(location).glob(f"periods/*/{MERGED_TABLE}/*"))) == 2
    fingerprint_before = next_sources.fingerprint(spark, NEW_PERIOD_TABLES)
    (tmp_path / "churn_logs_new" / "late.csv").write_text("msno,is_churn\nlate,0\n")
    assert next_sources.fingerprint(spark, NEW_PERIOD_TABLES) != fingerprint_before


def test_modified_and_new_upload_files_are_scored_exactly_once(
    spark, location, tmp_path, monkeypatch
):
    def write_upload(name, *row_ids):
        header = ",".join(UPLOADS)
        (tmp_path / name).write_text(
            "\n".join(
                [header, *(f"{row_id}{',' * header.count(',')}" for row_id in row_ids)]
            )
        )

    def score_and_get_ids(*paths):
        predictions_df = scoring.score_uploads(
            spark, list(map(str, paths)), location, version=1
        )
        return sorted(column(predictions_df, "row_id"))

    def append_or_fail(self, name, *args, append=Store.append):
        if name == scoring.UPLOAD_PREDICTIONS_TABLE:
            raise InterruptedError
        return append(self, name, *args)

    monkeypatch.setattr(scoring, "UPLOAD_PREDICTIONS_TABLE", "other_predictions")
    write_upload("upload.csv", 1)
    assert score_and_get_ids(tmp_path / "upload.csv", tmp_path) == [1]
    write_upload("upload.csv", 2, 3)
    write_upload("upload [1].csv", 4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "append", append_or_fail)
        score_and_get_ids(tmp_path)
    assert (
        score_and_get_ids(tmp_path)
        == score_and_get_ids(tmp_path, tmp_path / "upload.csv")
        == [1, 2, 3, 4]
    )


def test_plain_training_registers_features_retained_by_correlation_filter(
    spark, sources, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli, "Settings", partial(Settings, learner=FAST_SETTINGS.learner)
    )
    options = [
        "--history",
        sources.history,
        "--drop-correlated",
        "--training-partitions",
        "2",
    ]
    cli.main(["train", "--store", str(tmp_path), *options])
    warehouse = Warehouse(spark, str(tmp_path))
    preparation = warehouse.models.load(1).preparation
    assert "total_transactions" in preparation.dropped
    assert warehouse.features.read("x").columns[1:] == preparation.features
    run_log_df = warehouse.models.runs().filter("name = 'partitions'")
    assert_same_rows(run_log_df.select("run_name", "value"), [("plain model", 2.0)])


def test_uploads_are_validated_and_appended_once(spark, tables, location, tmp_path):
    uploads_df = read_table(spark, tables, "unseen_uploads")
    paths = {name: str(tmp_path / name) for name in ("whole", "unlabelled", "lacking")}
    write_csv(uploads_df, paths["whole"])
    write_csv(uploads_df.drop("is_churn"), paths["unlabelled"])
    write_csv(uploads_df.drop("login_freq"), paths["lacking"])

    initial_df = scoring.score_uploads(spark, [paths["whole"]], location, version=1)
    assert_same_rows(initial_df.select(uploads_df.columns), uploads_df)
    with pytest.raises(SourceError, match="lacks the columns login_freq"):
        scoring.score_uploads(
            spark, [paths["unlabelled"], paths["lacking"]], location, version=1
        )
    combined_df = scoring.score_uploads(
        spark, [paths["whole"], paths["unlabelled"]], location, version=1
    )
    assert_same_rows(
        combined_df.select("row_id", "prob_churn"),
        initial_df.select("row_id", "prob_churn").collect() * 2,
    )


@pytest.mark.parametrize(
    ("metric", "values", "percent", "action", "severity", "run_name"),
    [
        ("std", (50, 155), 5, "none", "low", None),
        ("std", (0, 115), 15, "retrain", "moderate", "plain model"),
        ("std", (0, 125), 25, "retune", "high", "tuned model"),
        ("mean", (8, 108), 16, "retrain", "moderate", "plain model"),
    ],
)
def test_drift_level_determines_retraining_action(
    spark, location, tmp_path, metric, values, percent, action, severity, run_name
):
    """Each measure takes the values 0 and 100 in the history and the two ``values`` in the new period."""
    columns_by_table = {
        "user_logs": (["date"], LISTENING_MEASURES),
        "transactions_logs": (
            ["transaction_date", "membership_expire_date"],
            PAYMENT_MEASURES,
        ),
    }
    for name, (date_cols, measure_cols) in columns_by_table.items():
        for suffix, period_values in (("", (0, 100)), ("_new", values)):
            rows = [
                ["a", *["20170301"] * len(date_cols), *[str(value)] * len(measure_cols)]
                for value in period_values
            ]
            lines = map(",".join, [["msno", *date_cols, *measure_cols], *rows])
            (tmp_path / f"{name}{suffix}.csv").write_text("\n".join(lines))

    warehouse = Warehouse(spark, location)
    latest_version = max(warehouse.models.versions())
    drift_sources = Sources(str(tmp_path), str(tmp_path))
    [decision] = monitoring.run_drift_job(
        spark, drift_sources, location, metric, FAST_SETTINGS
    ).collect()
    assert_same_rows(
        monitoring.read_monitoring_state(warehouse),
        [(*decision, latest_version + bool(run_name))],
    )
    assert (decision.drift, decision.action) == (pytest.approx(percent), action)
    assert all(decision[flag] == warehouse.is_raised(flag) for flag in FLAGS)
    new_runs_df = warehouse.models.runs().filter(f"model_version > {latest_version}")
    assert set(column(new_runs_df, "run_name")) == ({run_name} if run_name else set())
    assert severity in column(warehouse.control.read(NOTICES_TABLE), "severity")


def test_unmeasurable_drift_requires_manual_action_and_writes_no_features(
    spark, sources, tmp_path
):
    empty_window_settings = replace(
        FAST_SETTINGS, window=DateWindow(dt.date(2030, 1, 1), dt.date(2030, 1, 31))
    )
    [decision] = monitoring.run_drift_job(
        spark, sources, str(tmp_path), settings=empty_window_settings
    ).collect()
    assert tuple(decision) == (
        None,
        None,
        None,
        "manual",
        *[0] * 9,
    ) and not list_feature_files(str(tmp_path))


def test_append_mode_recovers_from_failed_run(spark, tables, sources, tmp_path):
    settings = Settings(mode="append", narrow=True)
    with pytest.raises(InvalidDatesError, match=r"transactions_logs\.transaction_date"):
        data_job.run_data_job(
            spark, sources, str(tmp_path), replace(settings, strict_dates=True)
        )
    partial_write_dir = (
        tmp_path / "features" / LISTENING_STAGE.table / "000001.full..stopped"
    )
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text(
        "made up: the start of a file that was never finished"
    )

    warehouse = data_job.run_data_job(spark, sources, str(tmp_path), settings)
    assert {
        table for table, action in warehouse.actions.items() if action == "kept"
    } == {"members", "train"}
    assert_matches_sql(
        warehouse.features.read(MERGED_TABLE),
        features_sql.WIDE_FEATURES_WITH_NEW_PERIOD,
        tables,
    )
    assert {("date", "date"), ("num_50", "tinyint")} <= set(
        warehouse.features.read("user_logs").dtypes
    )
    assert sorted(column(warehouse.control.read(NOTICES_TABLE), "severity")) == [
        "error",
        "info",
    ]


def test_load_writes_valid_sources_and_reports_missing_or_empty_ones(spark, tmp_path):
    (tmp_path / "churn_logs.csv").write_text("msno,is_churn\na,1\n")
    (tmp_path / "userlogs.csv").touch()
    error_pattern = (
        "missing: .*members_profile.*missing: .*transactions_logs.*empty: .*userlogs"
    )
    with pytest.raises(SourceError, match=error_pattern):
        loading.run_load(spark, Sources(str(tmp_path)), str(tmp_path / "warehouse"))
    assert_same_rows(
        Warehouse(spark, str(tmp_path / "warehouse")).features.read("train"), [("a", 1)]
    )


def test_cli_analyse_writes_query_result(spark, tables, tmp_path):
    cli.main(
        [
            "analyse",
            "features.merge_coverage",
            tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        features_sql.MERGE_COVERAGE,
        tables,
    )
