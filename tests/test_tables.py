import shutil
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gridtide.operators.upserts import DuplicateKeyError
from gridtide.sources import filesystem
from gridtide.sources.tables import AppendOnlyLog, Table
from tests.builders import day, make_df, collect_tuples

SCHEMA = {"date": "date", "code": "string", "value": "double", "version": "int"}
JANUARY = day(5)
FEBRUARY = day(40)
MARCH = day(70)
STORED_ROWS = [(JANUARY, "A", 1, 2), (FEBRUARY, "A", 2, 2), (MARCH, "A", 3, 2)]


@pytest.fixture(params=["date", None], ids=["by day", "undated"])
def any_table(spark, tmp_path, request):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, ["date", "code"], request.param
    )
    table.create(make_df(SCHEMA, STORED_ROWS))
    return table


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["date", "code"], "date")
    table.create(make_df(SCHEMA, STORED_ROWS))
    return table


@pytest.fixture
def log(spark, tmp_path):
    return AppendOnlyLog(spark, str(tmp_path / "log"), SCHEMA, ["date", "code"])


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that fails a write after its data is stored but before commit."""
    original_write_note = filesystem.write_note

    def fail_on_commit_marker(spark, path, text):
        if filesystem.COMMIT_MARKER in path:
            raise InterruptedError
        original_write_note(spark, path, text)

    @contextmanager
    def interrupt_commit():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "write_note", fail_on_commit_marker)
            yield

    return interrupt_commit


def files(table, pattern="**/*.parquet"):
    return set(Path(table.path).glob(pattern))


def test_missing_table_is_empty_until_first_upsert(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA, ["date", "code"], "date")
    assert (table.exists(), collect_tuples(table.read())) == (False, [])
    table.upsert_latest(make_df(SCHEMA, STORED_ROWS), ["version"])
    assert (table.exists(), collect_tuples(table.read())) == (True, STORED_ROWS)


def test_create_preserves_existing_rows(table):
    table.create()
    assert collect_tuples(table.read(FEBRUARY, MARCH)) == STORED_ROWS[1:]


def test_merge_applies_null_values_and_older_versions(any_table):
    batch = [(JANUARY, "A", None, 1), (JANUARY, "a", 9, 1)]
    for _ in range(2):
        any_table.merge(make_df(SCHEMA, batch))
        assert collect_tuples(any_table.read()) == batch + STORED_ROWS[1:]


def test_merge_updates_only_columns_and_months_in_batch(table):
    february_files = files(table, "*/*202402/*.parquet")
    table.merge(
        make_df(SCHEMA, [(JANUARY, "A", None), (MARCH, "B", 7)]).drop("version")
    )
    assert collect_tuples(table.read()) == [
        (JANUARY, "A", None, 2),
        *STORED_ROWS[1:],
        (MARCH, "B", 7, None),
    ]
    assert february_files and february_files == files(table, "*/*202402/*.parquet")


def test_merge_rejects_duplicate_keys(table):
    with pytest.raises(DuplicateKeyError):
        table.merge(make_df(SCHEMA, [(JANUARY, "A", 8, 3), (JANUARY, "A", 9, 3)]))
    assert collect_tuples(table.read()) == STORED_ROWS


def test_upsert_keeps_latest_version_and_prefers_batch_on_ties(table):
    batch = [(JANUARY, "A", 9, 1), (FEBRUARY, "A", None, 2), (MARCH, "A", 0, 3)]
    files_before = files(table)
    table.upsert_latest(make_df(SCHEMA, batch), ["version"])
    rewritten_days = sorted(
        file.parent.name[-8:] for file in files(table) - files_before
    )
    assert rewritten_days == ["20240105", "20240209", "20240310"]
    assert collect_tuples(table.read()) == [STORED_ROWS[0], *batch[1:]]


def test_bulk_loaded_days_can_be_updated_or_deleted_individually(table):
    month_rows = [(day(n), "A", n, 1) for n in range(1, 32)]
    table.overwrite(make_df(SCHEMA, month_rows))
    files_before = files(table)
    table.upsert_latest(make_df(SCHEMA, [(day(9), "A", 0, 2)]), ["version"])
    assert [file.parent.name for file in files(table) - files_before] == [
        "part=20240109"
    ]
    table.replace_range(make_df(SCHEMA, month_rows[:1]), day(1), day(3))
    assert collect_tuples(table.read()) == [
        month_rows[0],
        *month_rows[3:8],
        (day(9), "A", 0, 2),
        *month_rows[9:],
    ]
    assert collect_tuples(table.read(day(8), day(9)), "value") == [(0,), (8,)]


def test_mirror_rewrites_only_changed_partitions(table):
    files_before = files(table)
    rows = [STORED_ROWS[0], STORED_ROWS[1], STORED_ROWS[1]]
    for _ in range(2):
        table.mirror(make_df(SCHEMA, rows))
        assert collect_tuples(table.read()) == rows
        assert [file.parent.name for file in files(table) - files_before] == [
            "part=20240209"
        ]


def test_replace_groups_rewrites_only_affected_bucket(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["code"], n_buckets=4)
    rows = [(JANUARY, code, 1, 1) for code in "ABCDEFGH"]
    table.create(make_df(SCHEMA, rows))
    files_before = files(table)
    table.replace_groups(
        make_df(SCHEMA, STORED_ROWS).select("code"), make_df(SCHEMA, STORED_ROWS[1:])
    )
    assert len(files_before) > len(files(table) - files_before) == 1
    assert collect_tuples(table.read()) == rows[1:] + STORED_ROWS[1:]


def test_append_does_not_scan_unrelated_log_partitions(log, monkeypatch):
    log = replace(log, section=lambda: col("date"))
    fs_results = []

    def make_spy(func):
        return lambda *args: fs_results.append(result := func(*args)) or result

    for name in ("exists", "list_names"):
        monkeypatch.setattr(filesystem, name, make_spy(getattr(filesystem, name)))
    for batch_id in range(4):
        fs_results.clear()
        log.append_new(make_df(SCHEMA, [(day(batch_id), "A")]))
        log.append_batch(make_df(SCHEMA, STORED_ROWS), batch_id)
        assert fs_results == [[], []]
    assert log.read().count() == 4 * 4


def test_empty_batch_leaves_data_files_unchanged(table):
    files_before = files(table)
    table.merge(make_df(SCHEMA))
    table.upsert_latest(make_df(SCHEMA), ["version"])
    table.replace_range(make_df(SCHEMA), JANUARY, MARCH)
    assert files(table) == files_before


def test_replace_range_clears_months_missing_from_batch(table):
    batch = [(day(6), "B", 8, 1)]
    for _ in range(2):
        table.replace_range(make_df(SCHEMA, batch), day(6), day(69))
        assert collect_tuples(table.read()) == [STORED_ROWS[0], *batch, STORED_ROWS[2]]


def test_append_new_skips_existing_keys(log):
    log.create(make_df(SCHEMA, STORED_ROWS))
    for _ in range(2):
        log.append_new(make_df(SCHEMA, [(MARCH, "A", 9, 9), (MARCH, "B", 4, 1)]))
    assert collect_tuples(log.read()) == [*STORED_ROWS, (MARCH, "B", 4, 1)]


def test_append_batch_is_idempotent_across_failures_and_replays(log, stopped):
    duplicates_df = make_df(SCHEMA, STORED_ROWS[:1] * 2)
    with stopped():
        log.append_batch(duplicates_df, batch_id=0)
    assert (log.exists(), collect_tuples(log.read())) == (False, [])
    for batch_id in (0, 0, 1):
        log.append_batch(duplicates_df, batch_id)
    assert collect_tuples(log.read()) == STORED_ROWS[:1] * 4


def test_uncommitted_write_is_invisible_and_retry_loses_no_rows(any_table, stopped):
    first_row = (JANUARY, "B", 8, 1)
    second_row = (MARCH, "B", 9, 1)
    for write in (any_table.merge, any_table.overwrite):
        with stopped():
            write(make_df(SCHEMA, [first_row]))
        assert collect_tuples(any_table.read()) == STORED_ROWS

    for row in (first_row, second_row):
        any_table.merge(make_df(SCHEMA, [row]))
    assert collect_tuples(any_table.read()) == sorted(
        [*STORED_ROWS, first_row, second_row]
    )


def test_read_snapshot_is_isolated_from_later_writes(any_table):
    snapshot_df = any_table.read()
    files_before = files(any_table)
    any_table.overwrite(snapshot_df.filter("value > 1"))
    assert (collect_tuples(snapshot_df), collect_tuples(any_table.read())) == (
        STORED_ROWS,
        STORED_ROWS[1:],
    )
    assert files_before < files(any_table)


def test_only_replaced_months_are_reported_as_superseded(table):
    (january_dir,) = files(table, "*/*202401")
    assert table.superseded() == []
    table.merge(make_df(SCHEMA, [(JANUARY, "B", 8, 1)]))
    assert table.superseded() == [str(january_dir)]


def test_removing_superseded_directories_preserves_data(any_table, stopped, tmp_path):
    with stopped():
        any_table.overwrite(make_df(SCHEMA, STORED_ROWS))
    for value in (7, 8):
        any_table.merge(make_df(SCHEMA, [(JANUARY, "A", value, 3)]))
    superseded_paths = any_table.superseded()
    assert len(superseded_paths) == 3

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    pruned_path = shutil.copytree(
        any_table.path, str(tmp_path / "pruned"), ignore=ignore_superseded
    )
    assert collect_tuples(replace(any_table, path=pruned_path).read()) == [
        (JANUARY, "A", 8, 3),
        *STORED_ROWS[1:],
    ]


def test_date_range_read_prunes_partitions(table):
    (input_file,) = table.read(day(35), day(45)).inputFiles()
    assert "202402" in input_file


def test_derive_syncs_with_source_and_recomputes_only_changed_partitions(
    spark, table, tmp_path
):
    derived = Table(spark, str(tmp_path / "copy"), SCHEMA, ["date", "code"], "date")

    def derive_and_get_dates(context=""):
        processed = []
        derived.derive(
            [table],
            lambda df: processed.extend(collect_tuples(df, "date")) or df,
            context,
        )
        assert collect_tuples(derived.read()) == collect_tuples(table.read())
        return [date for (date,) in processed]

    assert derive_and_get_dates() == [JANUARY, FEBRUARY, MARCH]
    assert derive_and_get_dates() == []
    table.replace_range(make_df(SCHEMA, [(MARCH, "A", 9, 3)]), FEBRUARY, MARCH)
    assert derive_and_get_dates() == [MARCH]
    derived.merge(
        make_df(SCHEMA, [(JANUARY, "STRAY", 0, 0), (day(200), "STRAY", 0, 0)])
    )
    assert derive_and_get_dates() == [JANUARY]
    assert derive_and_get_dates("another calendar") == [JANUARY, MARCH]
