"""Check analyses on small synthetic datasets against hand-calculated results."""

import datetime as dt

import pytest

from stayline import schemas
from stayline.features.segments import churn_by_segment
from stayline.operators.interactions import compute_joint_histograms
from stayline.queries import deliveries, drift, evaluation, features, preparation
from stayline.sources.store import Store
from tests.support import INF, NAN, assert_same_rows, create_df, write_parquet


@pytest.fixture
def folder(tmp_path):
    def write_tables(**rows_by_table):
        for name, schema in schemas.TABLES.items():
            write_parquet(
                tmp_path / f"{name}.parquet", rows_by_table.get(name, []), schema
            )
        return str(tmp_path)

    return write_tables


def day(month, day_of_month):
    return dt.date(2017, month, day_of_month)


def make_transaction_row(member_id, transaction_date, expiry_date, cancelled=0):
    return member_id, 1, 30, 99, 99, 1, transaction_date, expiry_date, cancelled


def listening(member_id, date):
    return member_id, date, 1, 1, 1, 1, 1, 1, 1.0


def make_response_row(prediction, score, outcome, model="m"):
    return "a", model, dt.datetime(2016, 12, 1), prediction, score, outcome


def test_renewal_within_30_days_is_not_churn(spark, folder):
    history_rows = [
        make_transaction_row(member_id, 20170101, 20170131)
        for member_id in ("on time", "on time", "late", "cancelled")
    ]
    new_rows = [
        make_transaction_row("on time", 20170302, 20170401),
        make_transaction_row("late", 20170303, 20170402),
        make_transaction_row("cancelled", 20170201, 20170303, cancelled=1),
        make_transaction_row("last decided", 20170130, 20170301),
        make_transaction_row("last decided", 20170401, 20170501),
    ]
    assert_same_rows(
        features.churn_from_renewals(
            spark,
            folder(transactions_logs=history_rows, transactions_logs_new=new_rows),
        ),
        [
            ("on time", day(1, 31), day(3, 2), 0),
            ("on time", day(4, 1), None, None),
            ("late", day(1, 31), day(3, 3), 1),
            ("late", day(4, 2), None, None),
            ("cancelled", day(1, 31), None, 1),
            ("last decided", day(3, 1), None, 1),
        ],
    )


def test_out_of_range_ages_are_imputed_with_mean_of_all_non_null_ages(spark, folder):
    profiles = [
        ("a", 1, 0, "male", 7, 20170228),
        ("b", 13, 100, "female", None, 20170229),
        ("c", None, 102, "Male", 9, None),
        ("d", 5, None, None, 3, 201703),
    ]
    assert_same_rows(
        features.member_features(spark, folder(members_profile=profiles)),
        [
            ("a", "1", 67.33, 0, "7", day(2, 28)),
            ("b", "13", 100.0, 1, None, None),
            ("c", None, 67.33, None, "9", None),
            ("d", "5", None, 2, "3", None),
        ],
    )


def test_transaction_features_and_invalid_date_counts(spark, folder, store):
    rows = [
        ("a", 41, 30, 150, 120, 1, 20170101, 20170131, 0),
        ("a", 41, 0, 0, 30, 0, 20170201, 20170304, 1),
        ("a", 38, 0, 0, 0, 0, 20170230, 20170310, 0),
        ("a", None, 10, 30, 20, 1, 20170301, None, 0),
        (None, 1, 1, 1, 1, 1, -1, 0, 1),
    ]
    features_df = features.transaction_features(
        spark, folder(transactions_logs=rows), store.location
    )
    date_features = (day(1, 1), day(3, 1), 3, day(3, 10))
    assert_same_rows(
        features_df,
        [
            (
                "a",
                3,
                2,
                10.0,
                3,
                45.0,
                42.5,
                0.5,
                1,
                *date_features,
                0.25,
                1,
                2.5,
                0.5,
                1,
                2.0,
                30.5,
                1,
            )
        ],
    )
    assert store.read_document("transactions_invalid_dates") == {
        "transaction_date": 2,
        "membership_expire_date": 1,
    }


@pytest.mark.parametrize("rows", [[], [make_transaction_row(None, 0, 20170101)]])
def test_empty_or_null_key_transactions_produce_no_features(spark, folder, store, rows):
    assert (
        features.transaction_features(
            spark, folder(transactions_logs=rows), store.location
        ).collect()
        == []
    )
    assert sum(store.read_document("transactions_invalid_dates").values()) == len(rows)


def test_classification_report(spark, folder):
    responses = [
        *[make_response_row("0 - no churn", 0.0, 0)] * 3,
        make_response_row("1 - churn", 0.0, 0),
        make_response_row("1", 0.0, 1),
        make_response_row("?", 0.0, 1),
    ]
    assert_same_rows(
        evaluation.class_report(spark, folder(model_replies=responses)),
        [
            ("m", "0", 1.0, 0.75, 6 / 7, 4),
            ("m", "1", 0.5, 1.0, 2 / 3, 1),
            ("m", "macro avg", 0.75, 0.875, 16 / 21, 5),
            ("m", "weighted avg", 0.9, 0.8, 86 / 105, 5),
        ],
    )


def test_precision_recall_curve(spark, folder):
    scores_and_labels = [(0.9, 1), (0.5, 0), (0.5, 1), (0.1, 0), (NAN, 1), (0.7, None)]
    responses = [
        *(make_response_row("1", *pair) for pair in scores_and_labels),
        make_response_row("0", 0.3, 0, "no churners"),
    ]
    assert_same_rows(
        evaluation.precision_recall_curve(spark, folder(model_replies=responses)),
        [
            ("m", 0.9, 1, 1.0, 0.5, 5 / 6),
            ("m", 0.5, 3, 2 / 3, 1.0, 5 / 6),
            ("m", 0.1, 4, 0.5, 1.0, 5 / 6),
            ("no churners", 0.3, 1, 0.0, None, None),
        ],
    )


def test_rejected_rows_are_counted_under_first_failed_rule(spark, folder):
    known_member_logs = [
        listening("known", date)
        for date in (20170301, 20170302, 20170302, 20170330, 20170331)
    ]
    unmatched_logs = [
        listening(member_id, 20170315) for member_id in (None, "Known", "unlabelled")
    ]
    data_dir = folder(
        members_profile=[
            (member_id, *[None] * 5) for member_id in ("known", "unlabelled")
        ],
        churn_logs=[("known", 0), ("Known", 0)],
        user_logs_new=[*known_member_logs, *unmatched_logs, listening(None, 20170332)],
        transactions_logs_new=[
            make_transaction_row("known", 20170315, 20171230),
            make_transaction_row("Known", 20170315, 20171231),
        ],
    )
    assert_same_rows(
        deliveries.new_period_filter_counts(spark, data_dir),
        [
            ("user_logs_new", "bad_date", 1, 0),
            ("user_logs_new", "outside_window", 2, 1),
            ("user_logs_new", "no_profile", 2, 1),
            ("user_logs_new", "no_label", 1, 1),
            ("user_logs_new", "accepted", 3, 1),
            ("transactions_logs_new", "expiry", 1, 1),
            ("transactions_logs_new", "accepted", 1, 1),
        ],
    )


def test_csv_schema_inference_uses_all_values(spark, folder):
    lines = [
        "",
        'whole,"huge",mixed,padded,empty\r',
        '-1,1,1,1,""',
        '"+2",9223372036854775808,.5e1, 2',
        "3",
    ]
    schema_df = deliveries.csv_schema_inference(
        spark, folder(csv_lines=[("f", *line) for line in enumerate(lines, 1)])
    )
    assert_same_rows(
        schema_df.drop("file_name"),
        [
            (1, "whole", "bigint", 3),
            (2, "huge", "double", 2),
            (3, "mixed", "double", 2),
            (4, "padded", "string", 2),
            (5, "empty", "string", 0),
        ],
    )


def test_segment_lift_is_relative_to_overall_churn_rate(spark):
    members = create_df(
        spark, [(1, 1), (1, 0), (2, 0), (None, 0)], "plan int, is_churn bigint"
    )
    expected = [
        ("plan", "1", 2, 1, 0.5, 2.0),
        ("plan", "2", 1, 0, 0.0, 0.0),
        ("plan", "none", 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(churn_by_segment(members, {"plan": "plan"}), expected)
    assert_same_rows(
        churn_by_segment(members.filter("plan = 2"), {"plan": "plan"}),
        [("plan", "2", 1, 0, 0.0, None)],
    )


def test_joint_histograms_use_pairwise_complete_rows(spark):
    rows = [
        (0, 1.0, 7, None),
        (4, 3.0, 7, None),
        (2, 3.0, None, None),
        (1, INF, 7, None),
    ]
    assert_same_rows(
        compute_joint_histograms(
            create_df(spark, rows, "a int, b double, c int, d int"), bins=2
        ),
        [
            ("a", "b", 0, 0, 0.0, 1.0, 1),
            ("a", "b", 1, 1, 2.0, 2.0, 2),
            ("a", "c", 0, 0, 0.0, 7.0, 2),
            ("a", "c", 1, 0, 2.0, 7.0, 1),
            ("b", "c", 0, 0, 1.0, 7.0, 1),
            ("b", "c", 1, 0, 2.0, 7.0, 1),
        ],
    )


def test_analyses_reuse_persisted_state_across_runs(spark, folder, tmp_path):
    location = str(tmp_path / "lasting")
    for cities in ([3, 10, 4], [4]):
        data_dir = folder(
            members_profile=[(str(city), city, *[None] * 4) for city in cities]
        )
        encoded_df = preparation.one_hot_drop_first(spark, data_dir, location)
        assert_same_rows(encoded_df.filter("msno = '4'"), [("4", [0, 1], [], [])])
        drift.drift_by_column(spark, data_dir, location=location)
    assert Store(spark, location).read("drift_log").count() == 2 * 26
