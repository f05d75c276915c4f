from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gridtide import session


def test_new_run_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={session.CHECKPOINT_DIR_KEY: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    first_dir, second_dir = (session.new_run_dir(stub_session, "run") for _ in range(2))
    assert first_dir.startswith(f"{tmp_path}/run-")
    assert first_dir != second_dir


def test_cluster_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_default_conf_applies_only_to_unset_keys(spark):
    isolated_session = spark.newSession()
    overridden_key, *unset_keys = session.TUNING_CONF
    isolated_session.conf.set(overridden_key, "false")
    session.apply_default_conf(isolated_session)
    assert isolated_session.conf.get(overridden_key) == "false"
    assert [isolated_session.conf.get(key) for key in unset_keys] == [
        session.TUNING_CONF[key] for key in unset_keys
    ]


def test_materialized_rows_are_computed_once(spark):
    materialized_df = session.materialize(
        spark.range(3).selectExpr("reflect('java.lang.Math', 'random')")
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_materialize_sized_writes_multiple_row_groups_for_parallel_reads(spark):
    source_df = spark.range(1_500_000, numPartitions=1).selectExpr(
        "id % 7 AS day", "rand(1) AS value"
    )
    materialized_df = session.materialize_sized(source_df)
    (path,) = materialized_df.inputFiles()
    metadata = pq.read_metadata(path)
    assert metadata.num_row_groups > 1
    assert [metadata.row_group(0).column(n).is_stats_set for n in range(2)] == [
        True,
        False,
    ]
    actual, expected = (
        sorted(df.filter("value < 1e-4").collect())
        for df in (materialized_df, source_df)
    )
    assert actual == expected
