"""Tests for published tables, upserts and storage jobs, including failures and reruns."""

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.hostile_tables import HEADER, generate_edge_case_tables
from txnlens.jobs import datasets, loading
from txnlens.jobs.scoring import publish_scores
from txnlens.jobs.upserts import ScoreTable, TransactionTable
from txnlens.operators.frames import aggregate, create_local_df
from txnlens.plans.datasets_sql import FEED_UPSERT
from txnlens.plans.stored_trees_sql import RESCORE_UPSERT, SCORE_ALL_ROWS
from txnlens.session import (
    checkpoint,
    new_run_folder,
    session_setting,
    get_shared_folder,
)
from txnlens.sources import keyed
from txnlens.sources.exports import parse_csv_lines, read_csv, read_export_lines
from txnlens.sources.published import PublishedTable
from txnlens.sources.scratch import ScratchSpace, store
from txnlens.sources.tables import SCHEMAS, read_table
from txnlens.trees.scoring import TreeScorer


@pytest.fixture
def log(spark, hostile_dir):
    return read_table(spark, hostile_dir, "txn_log")


@pytest.fixture
def feed_batches(spark):
    """Return the shuffled feed as three batches, followed by a replay of the first."""
    messages = generate_edge_case_tables()["txn_feed"]
    random.Random(2).shuffle(messages)
    return [
        create_local_df(spark, messages[i::3], SCHEMAS["txn_feed"])
        for i in (0, 1, 2, 0)
    ]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "odd, name"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.publish(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert [
        table.read(0).count(),
        table.read().count(),
        table.read_appended().count(),
    ] == [3, 5, 8]


def test_republishing_existing_version_is_noop(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(3), version=7)
    assert table.publish(spark.range(4), version=7).count() == 3
    assert list(table.versions()) == [7]


def test_publish_lists_only_nearby_version_markers(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    for version in (5, 999, 1000, 2_000_001):
        table.publish(spark.range(1), version, note={"é": version})
    assert list(table.versions(after=5)) == [999, 1000, 2_000_001]
    assert [table.latest_version(before) for before in (5, 1000, 2_000_001)] == [
        -1,
        999,
        1000,
    ]
    assert table.note(999) == {"é": 999}

    listed_dirs = set()
    original_newest_first = table._newest_first

    def spy(before=math.inf, group="_published"):
        listed_dirs.add(group.rpartition("/")[2])
        return original_newest_first(before, group)

    monkeypatch.setattr(table, "_newest_first", spy)
    table.publish(spark.range(1))
    assert listed_dirs == {"_published", "v0002000000"}


def test_upsert_reads_and_compacts_only_affected_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "KEYS_PER_RANGE", 100)
    monkeypatch.setattr(keyed, "UPSERTS_PER_SNAPSHOT", 2)
    table = keyed.KeyedTable(
        spark, str(tmp_path), "id", lambda df: aggregate(df, ["id"], v="max(v)")
    )
    table.create(spark.range(500).selectExpr("id", "0 AS v"))
    # Corrupt the files of all unaffected key ranges so that any read of them fails.
    unaffected_files = {
        path: path.read_bytes() for path in tmp_path.glob("*/key_range=[1-4]/*.parquet")
    }
    for path in unaffected_files:
        path.write_bytes(b"corrupted")
    for v in (1, 2, 3):
        table.upsert(create_df(spark, "id long, v int", [(v, v), (500 + v, v)]))
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    assert len(unaffected_files) == len(list(tmp_path.glob("*/key_range=[1-4]"))) == 4
    assert not any(
        "v0000000000" in f and "key_range=0" in f for f in table.read().inputFiles()
    )
    expected = dict.fromkeys(range(500), 0) | {1: 1, 2: 2, 3: 3, 501: 1, 502: 2, 503: 3}
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.changes_after(2)) == [
        (3, 0, -1),
        (3, 3, 1),
        (503, 3, 1),
    ]


def test_read_after_large_upsert_does_not_shuffle_stored_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("txnlens.operators.frames.MAX_BROADCAST_ROWS", 20)
    ids = [-(2**63), *range(-600, 600), 2**63 - 1]
    changed_ids = {*ids[::3], ids[-1]}
    table = keyed.KeyedTable(
        spark, str(tmp_path), "id", lambda df: aggregate(df, ["id"], v="sum(v)")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.create(create_df(spark, "id long, v long", [(i, 1) for i in ids]))
        table.upsert(create_df(spark, "id long, v long", [(i, 1) for i in changed_ids]))
        current_df = table.read()
        assert (
            "SortMergeJoin"
            not in current_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_sorted_rows(current_df) == [
            (i, 1 + (i in changed_ids)) for i in ids
        ]


def make_max_value_table(spark, path):
    return keyed.KeyedTable(
        spark, str(path), "id", lambda df: aggregate(df, ["id"], v="max(v)")
    )


def with_row_counter(df, counter):
    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_create_scans_input_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "KEYS_PER_RANGE", 100)
    input_df = spark.range(-150, 150).selectExpr("id", "0 AS v")
    table = make_max_value_table(spark, tmp_path / "odd, name")
    rows_read = spark.sparkContext.accumulator(0)
    table.create(with_row_counter(input_df, rows_read))
    assert (rows_read.value, collect_sorted_rows(table.read())) == (
        300,
        collect_sorted_rows(input_df),
    )


def test_keys_are_recounted_only_if_they_may_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("txnlens.operators.frames.MAX_BROADCAST_ROWS", 4)
    table = make_max_value_table(spark, tmp_path)
    input_df = spark.range(2000).selectExpr("id", "0 AS v")
    count_calls = []
    original_count = type(input_df).count
    monkeypatch.setattr(
        type(input_df), "count", lambda df: count_calls.append(df) or original_count(df)
    )
    table.create(input_df)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for start, expect_broadcast in [(0, True), (600, True), (1200, False)]:
            table.upsert(
                create_df(spark, "id long, v int", [(start, 1), (start + 300, 1)])
            )
            assert ("Broadcast" in get_physical_plan(table.read())) == expect_broadcast
            assert bool(count_calls) != expect_broadcast


def test_upsert_scans_stored_rows_once_and_merges_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    table = make_max_value_table(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)
    plans = []
    table.create(spark.range(300).selectExpr("id", "int(id % 3) AS v"))
    original_scan = table._scan

    def fake_publish(_, df, *args):
        assert len(df.collect()) == 2 * 150 + 50
        plans.append(df._jdf.queryExecution().executedPlan().executedPlan().toString())

    monkeypatch.setattr(
        table,
        "_scan",
        lambda folders: with_row_counter(original_scan(folders), rows_read),
    )
    monkeypatch.setattr(PublishedTable, "publish", fake_publish)
    table.upsert(spark.range(400).selectExpr("id - id % 2 AS id", "int(id % 5) AS v"))
    merge_plan = (
        plans[0].partition("functions=[max(")[2].partition("functions=[partial_max(")[0]
    )
    assert rows_read.value == 300
    assert merge_plan and "Exchange" not in merge_plan


def test_keyed_table_handles_metadata_without_change_counts(spark, tmp_path):
    table = make_max_value_table(spark, tmp_path)
    table.create(create_df(spark, "id long, v int", [(1, 0), (2, 0)]))
    table.upsert(create_df(spark, "id long, v int", [(1, 1)]))
    published_table = PublishedTable(spark, str(tmp_path))
    metadata = {name: published_table.note()[name] for name in ("schema", "layout")}
    published_table.publish(table.read().limit(0), note=metadata)
    table.upsert(create_df(spark, "id long, v int", [(3, 1)]))
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 0), (3, 1)]
    assert published_table.note()["changes"] == []


def test_keyed_table_with_empty_input_duplicate_keys_and_null_keys(spark, tmp_path):
    def upsert_and_collect(name, existing_rows, incoming_rows):
        table = make_max_value_table(spark, tmp_path / name)
        table.create(create_df(spark, "id long, v int", existing_rows))
        table.upsert(create_df(spark, "id long, v int", incoming_rows))
        return collect_sorted_rows(table.read())

    assert upsert_and_collect("empty", [], []) == []
    assert upsert_and_collect("new", [], [(1, None), (1, None)]) == [(1, None)]
    assert upsert_and_collect("twice", [(1, 0), (1, 5), (2, 0), (2, 0)], [(1, 3)]) == [
        (1, 5),
        (2, 0),
        (2, 0),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upsert_and_collect("null", [(None, 0), (1, 0)], [(1, 1)])


def test_scratch_cleanup_preserves_stored_tables(spark):
    with ScratchSpace(spark, "test") as scratch:
        stored_df = store(scratch.store(spark.range(3)), "test")
        scratch_dir = Path(scratch.new_path()).parent
        assert scratch_dir.exists()
    assert (scratch_dir.exists(), stored_df.count()) == (False, 3)


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    PublishedTable(spark, str(tmp_path)).publish(spark.range(3))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_is_written_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("upserts_per_snapshot", [3, keyed.UPSERTS_PER_SNAPSHOT])
def test_feed_upsert_is_independent_of_batching(
    spark, log, feed_batches, hostile_dir, tmp_path, monkeypatch, upserts_per_snapshot
):
    monkeypatch.setattr(keyed, "UPSERTS_PER_SNAPSHOT", upserts_per_snapshot)
    for batch_df in feed_batches:
        table = TransactionTable(spark, str(tmp_path))
        table.create(log)
        table.apply(batch_df)
    assert_matches_sql(table.read(), FEED_UPSERT, hostile_dir)


def test_incremental_rescoring_matches_scoring_merged_table(
    spark, log, feed_batches, hostile_dir, tmp_path
):
    scorer = TreeScorer.stored(read_table(spark, hostile_dir, "tree_nodes"), ["wide"])
    score_table = ScoreTable(spark, str(tmp_path / "scores"), scorer)
    score_table.create(log)
    for batch_df in feed_batches:
        score_table.apply(batch_df)
    merged_table = TransactionTable(spark, str(tmp_path / "merged"))
    merged_table.create(log)
    merged_table.apply(read_table(spark, hostile_dir, "txn_feed"))

    assert_matches_sql(score_table.rescored(), RESCORE_UPSERT, hostile_dir)
    assert collect_sorted_rows(score_table.read()) == collect_sorted_rows(
        scorer.score(merged_table.read()), *score_table.read().columns
    )


def test_publish_scores_is_idempotent(spark, log, hostile_dir, tmp_path):
    for _ in range(2):
        publish_scores(
            log, read_table(spark, hostile_dir, "tree_nodes"), "wide", str(tmp_path)
        )
    assert_matches_sql(
        PublishedTable(spark, str(tmp_path)).read(), SCORE_ALL_ROWS, hostile_dir
    )


def test_subsets_are_individually_readable_and_overwritten_on_rerun(
    spark, log, tmp_path
):
    datasets.write_subsets(log, "type", str(tmp_path))
    for value in (
        None,
        "",
        "TRANSFER",
        "transfer",
        "__HIVE_DEFAULT_PARTITION__",
        "X" * 3000,
    ):
        expected = [row for row in log.collect() if row.type == value]
        assert expected
        assert_same_rows(
            datasets.read_subset(spark, str(tmp_path), value).collect(), expected
        )
    datasets.write_subsets(log.filter("type = 'PAYMENT'"), "type", str(tmp_path))
    assert datasets.read_subset(spark, str(tmp_path), "TRANSFER").isEmpty()


def test_valid_and_rejected_rows_reconcile_with_log(spark, log, tmp_path):
    valid_df = datasets.build_modelling_table(log, str(tmp_path))
    rejected_df = PublishedTable(spark, f"{tmp_path}/rejected").read()
    assert collect_sorted_rows(
        valid_df.union(rejected_df.drop("reason")), "txn_id"
    ) == collect_sorted_rows(log, "txn_id")


def test_csv_load_accounts_for_every_line(spark, tmp_path):
    # Synthetic export lines, some deliberately malformed.
    record = '1, TRANSFER ,1.25E3,"C1,n/a,0,C2,,1e999,1,1.0'
    source_dir = Path(tmp_path, "exports")
    source_dir.mkdir()
    (source_dir / "a.csv").write_text(
        "\r\n".join([HEADER, record, "", "2,cut off", HEADER, record])
    )
    (source_dir / "b.csv").write_text(HEADER + "\n")
    for _ in range(2):
        loading.load_exports(
            read_export_lines(spark, str(source_dir)), f"{tmp_path}/loaded"
        )
    loaded_df = PublishedTable(spark, f"{tmp_path}/loaded").read()

    expected_row = (1, "TRANSFER", 1250.0, '"C1', None, 0.0, "C2", None, None, 1, None)
    assert collect_sorted_rows(
        loading.get_loaded_transactions(loaded_df).drop("line_id")
    ) == [expected_row, expected_row]
    assert collect_sorted_rows(
        loading.get_quarantined_lines(loaded_df).drop("line_id")
    ) == [("a.csv", "2,cut off")]
    totals = collect_sorted_rows(loading.compute_file_totals(loaded_df))
    assert totals == [("a.csv", 2, 1, 3, 2, 2500), ("b.csv", 0, 0, 1, 0, 0)]
    assert loaded_df.select("line_id").distinct().count() == 7


def test_read_csv_with_inferred_or_explicit_schema(spark, tmp_path):
    rows = [(1, "PAYMENT", 9.5), (2, None, math.pi)]
    ddl = "step long, type string, amount double"
    create_df(spark, ddl, rows).write.csv(f"{tmp_path}/c", header=True)
    inferred_df = read_csv(spark, f"{tmp_path}/c")
    assert inferred_df.dtypes == [
        ("step", "int"),
        ("type", "string"),
        ("amount", "double"),
    ]
    assert collect_sorted_rows(inferred_df) == rows
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/c", ddl)) == rows


def test_csv_reader_options_and_strict_mode(spark, tmp_path):
    # Synthetic input with a quoted newline, which looks like a truncated record without multiLine.
    (tmp_path / "a.csv").write_text('id,type,amount\n1,"two\nlines",2.5\n')
    multiline_df = read_csv(spark, str(tmp_path), strict=True, multiLine=True)
    assert collect_sorted_rows(multiline_df) == [(1, "two\nlines", 2.5)]
    lines_df = create_df(
        spark, "line_id long, line string", enumerate(["id,a b", " ", '1,"x,y"', "2"])
    )
    assert collect_sorted_rows(parse_csv_lines(lines_df, ["id", "a b"])) == [
        (2, "1", "x,y"),
        (3, "2", None),
    ]
    malformed_dfs = [
        read_csv(spark, str(tmp_path), strict=True),
        parse_csv_lines(lines_df, ["id"], True),
    ]
    for df in malformed_dfs:
        with pytest.raises(Py4JJavaError, match="MALFORMED"):
            df.collect()


def test_line_ids_are_stable_and_duplicate_file_names_are_disambiguated(
    spark, tmp_path
):
    names = ["a/export.csv", "b c+%20/export.csv"]
    for name in names:
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True)
        path.write_text("".join(f"line {i % 7}\n" for i in range(300)))
    expected = [(i, names[i // 300], f"line {i % 300 % 7}") for i in range(600)]
    for max_partition_bytes in ("128m", "333"):
        with session_setting(
            spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
        ):
            assert (
                collect_sorted_rows(
                    read_export_lines(spark, f"{tmp_path}/in box/*/*.csv")
                )
                == expected
            )
    assert read_export_lines(spark, str(path)).first().file_name == "export.csv"
