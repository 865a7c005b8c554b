from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stayline import runtime
from stayline.features.incremental import FeatureTable
from stayline.operators.grouping import AggregationSpec
from stayline.sources import store as store_module
from stayline.sources.store import Store
from tests.support import assert_same_rows, column, create_df


def test_failed_write_leaves_table_unchanged(spark, store):
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "IF(id < 3, id, raise_error('lost')) AS id"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.write("t", failing_df)
    assert not store.exists("t")
    store.write("t", spark.range(1))
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.append("t", failing_df, "batch")
    assert store.append("t", spark.range(5, 6), "batch")
    assert not store.append("t", spark.range(9, 10), "batch")
    assert sorted(column(Store(spark, store.location).read("t"), "id")) == [0, 5]
    assert column(store.write("t", spark.range(7, 8)), "id") == [7]


def test_append_rejects_schema_mismatch(spark, store):
    store.write("t", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        store.append("t", spark.range(1).selectExpr("int(id) AS id"))


def test_upserts_keep_latest_row_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "UPSERTS_PER_FOLD", 2)
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]
    ):
        store.upsert(
            "t", create_df(spark, rows, "k string, v int"), ["k"], f"batch-{batch_id}"
        )
    assert not store.upsert(
        "t", create_df(spark, [("a", 9)], "k string, v int"), ["k"], "batch-0"
    )
    assert_same_rows(store.read_latest("t", ["k"]), [("a", 2), ("b", 4), ("c", 3)])
    assert store.read("t").count() == 4


def test_feature_table_recovers_from_interruption_and_is_idempotent(
    spark, store, monkeypatch
):
    table = FeatureTable(
        store,
        "t",
        AggregationSpec("k", {"mean": ("mean", "x"), "kinds": ("nunique", "x")}),
    )
    table.apply(
        "old",
        create_df(spark, [("a", 1), ("a", 2), ("b", 5), (None, 0)], "k string, x int"),
    )
    new_df = create_df(spark, [("a", 2), ("a", 7), ("c", None)], "k string, x int")

    def fail_on_feature_write(name, *args, original_write=store.write):
        if name == "t":
            raise InterruptedError
        return original_write(name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write", fail_on_feature_write)
        table.apply("new", new_df)
    assert_same_rows(
        table.read(), [("a", 1.5, 2, "inserted"), ("b", 5.0, 1, "inserted")]
    )
    assert table.apply("new", new_df)
    assert not table.apply("new", new_df)
    assert_same_rows(
        table.read(),
        [
            ("a", 3.0, 3, "updated"),
            ("b", 5.0, 1, "unchanged"),
            ("c", None, 0, "inserted"),
        ],
    )
    assert table.apply("newer", new_df)
    assert_same_rows(
        table.read(),
        [
            ("a", 3.5, 3, "updated"),
            ("b", 5.0, 1, "unchanged"),
            ("c", None, 0, "updated"),
        ],
    )
    assert store.read("t_partials").count() == 5


def fake_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={runtime.CHECKPOINT_SETTING: configured_dir}
        ),
        checkpoint_dirs,
    )


def test_cluster_requires_shared_checkpoint_dir():
    session, checkpoint_dirs = fake_session("yarn", "hdfs:///shared")
    assert [runtime.get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(fake_session("yarn", None)[0])


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        runtime.concurrent_map(spark, lambda x: finished.append(1 / x), range(30))
    assert len(finished) == 29


@pytest.mark.parametrize(("counted", "shuffles"), [("", 0), ("xy", 1)])
def test_features_from_partial_aggregates_need_at_most_one_shuffle(
    spark, store, monkeypatch, counted, shuffles
):
    def capture_plan_and_write(self, name, df, *args, original_write=Store.write):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(self, name, df, *args)

    plans = {}
    monkeypatch.setattr(Store, "write", capture_plan_and_write)
    input_df = spark.sql(
        "SELECT * FROM VALUES ('a', 1, 5), ('a', 3, 5), ('a', 3, NULL), ('b', NULL, NULL) AS t(k, x, y)"
    )
    aggregations = {
        agg_func: (agg_func, "x") for agg_func in ("count", "sum", "mean", "min", "max")
    }
    spec = AggregationSpec(
        "k",
        {**aggregations, **{f"{name}_kinds": ("nunique", name) for name in counted}},
    )
    for period in ("first", "second"):
        FeatureTable(store, "t", spec).apply(period, input_df)
    assert_same_rows(store.read("t"), spec.of(input_df.union(input_df)))
    assert plans["t"].count("Exchange") == shuffles and "Expand" not in plans["t"]
