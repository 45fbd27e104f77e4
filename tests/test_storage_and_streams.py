"""Tests for file I/O and for streaming restarts and failure recovery."""

import csv
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from foldwise.__main__ import main
from foldwise.operators.action_values import explode_action_values
from foldwise.operators.trials import expand_trials
from foldwise.plans.driving import sql
from foldwise.plans.driving.steps import (
    read_steps_and_agents,
    stream_trial_totals,
    trial_log_export,
)
from foldwise.plans.driving.values import action_value_report
from foldwise.plans.experiments.searches import fold_score_sheet
from foldwise.sources.deliveries import read_loaded_lines
from foldwise.sources.inference import read_csv_with_inferred_schema
from foldwise.sources.outputs import (
    BucketedLog,
    UpsertTable,
    get_current_path,
    read_csv_output,
    write_csv,
)
from foldwise.sources.schemas import (
    BUYER_SPEND,
    CAB_STEPS,
    CAB_TRIALS,
    CAMPAIGN_CALLS,
    CLAIMS_TEST,
    SPEND_FEED,
)
from foldwise.sources.tables import InputError, read_table
from foldwise.sources.value_store import ActionValueStore
from foldwise.storage import get_checkpoint_dir, create_inline_table
from foldwise.streaming import landing as landing_folders
from foldwise.streaming.files import load_new_files
from foldwise.streaming.landing import run_available_now, read_landing_stream
from foldwise.streaming.steps import (
    upsert_action_values,
    upsert_trial_totals,
    get_totals_table,
)
from tests.helpers import assert_same_rows, to_pandas, run_sql

SPEND_HEADER = "Channel,Region,Fresh,Milk,Grocery,Frozen,Detergents_Paper,Delicatessen"


def local(spark, output_dir) -> Path:
    return Path(get_current_path(spark, str(output_dir)).removeprefix("file:"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_input_files_and_columns_are_reported(spark, tmp_path, capsys):
    assert main(["segments", str(tmp_path), str(tmp_path / "out")]) == 2
    assert "buyer_spend.parquet" in capsys.readouterr().err
    (tmp_path / "buyer_spend.csv").write_text(SPEND_HEADER.replace("Milk,", "") + "\n")
    with pytest.raises(InputError, match="lacks the columns milk"):
        read_table(spark, str(tmp_path), BUYER_SPEND)


def test_csv_read_maps_header_aliases_and_generates_missing_key(spark, tiny, tmp_path):
    calls = pd.read_parquet(
        f"{tiny}/campaign_calls.parquet", dtype_backend="numpy_nullable"
    ).dropna()
    header_aliases = {
        "credit_default": "default",
        "call_month": "month",
        "emp_var_rate": "emp.var.rate",
    }
    raw_calls = calls.drop(columns="call_id").rename(columns=header_aliases)
    raw_calls.to_csv(
        tmp_path / "campaign_calls.csv",
        sep=";",
        index=False,
        quoting=csv.QUOTE_NONNUMERIC,
    )
    actual = to_pandas(read_table(spark, str(tmp_path), CAMPAIGN_CALLS), "call_id")
    assert actual["call_id"].tolist() == list(range(len(calls)))
    for name in ("age", "job", "credit_default", "emp_var_rate", "y"):
        assert actual[name].tolist() == calls[name].tolist()


def test_claims_round_trip_through_csv(spark, tiny, tmp_path):
    claims_df = read_table(spark, tiny, CLAIMS_TEST).withColumns(
        {"cat1": F.lit(""), "cat2": F.lit(' "A",\n ')}
    )
    claims_df = claims_df.fillna(0.5)
    write_csv(claims_df.withColumnRenamed("claim_id", "id"), str(tmp_path / "written"))
    (tmp_path / "claims_test.csv").symlink_to(local(spark, tmp_path / "written"))
    assert_same_rows(read_table(spark, str(tmp_path), CLAIMS_TEST), claims_df)


def test_integers_written_as_floats_by_pandas_are_preserved(spark, tiny, tmp_path):
    pd.read_parquet(f"{tiny}/buyer_spend.parquet").to_csv(
        tmp_path / "buyer_spend.csv", index=False
    )
    assert ".0," in (tmp_path / "buyer_spend.csv").read_text()
    assert_same_rows(
        read_table(spark, str(tmp_path), BUYER_SPEND),
        read_table(spark, tiny, BUYER_SPEND),
    )


@pytest.mark.parametrize("value", ["1.5", "many", "1e30"])
def test_type_mismatches_are_reported(spark, tmp_path, value):
    (tmp_path / "buyer_spend.csv").write_text(
        f"{SPEND_HEADER}\n1,NA,3,{value},5,6,7,\n"
    )
    with pytest.raises(
        InputError, match=f"milk has 1 values that are not bigint, such as '{value}'"
    ):
        read_table(spark, str(tmp_path), BUYER_SPEND)


def test_csv_read_infers_schema_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "id|net.price|code|ok|note",
        '1|7|007|TRUE|"two',
        "",
        'and ""three"" lines"',
        '2|1.5|x|false|"cut off',
        '3||"a|b"||"',
        'starts with a break|"\r',
        "4|too few",
        '5|2e1|""|true|"also',
        'two"',
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    valid_df, quarantine_df = read_csv_with_inferred_schema(
        spark, str(tmp_path / "any.csv"), "|"
    )
    assert (
        valid_df.schema.simpleString()
        == "struct<id:bigint,net_price:double,code:string,ok:boolean,note:string>"
    )
    assert sorted(valid_df.collect()) == [
        (1, 7.0, "007", True, 'two\n\nand "three" lines'),
        (3, None, "a|b", None, "\nstarts with a break|"),
        (5, 20.0, None, True, "also\ntwo"),
    ]
    assert sorted(quarantine_df.collect()) == [(5, lines[4]), (8, lines[7])]


def test_only_completed_reruns_replace_score_sheet(spark, tiny, odd, tmp_path):
    fold_score_sheet(spark, tiny, str(tmp_path))
    sheet_df = fold_score_sheet(spark, odd, str(tmp_path))
    (tmp_path / "score_sheet" / "edition-000002-unfinished").mkdir()
    assert_same_rows(
        read_csv_output(spark, str(tmp_path / "score_sheet"), sheet_df.schema), sheet_df
    )


def test_exported_trial_logs_are_sorted_and_readable_by_trial_report(
    spark, odd, tmp_path
):
    exported_df = trial_log_export(spark, odd, str(tmp_path))
    export_dir = local(spark, tmp_path / "trial_logs")
    for agent_dir in export_dir.glob("agent_id=*"):
        log = pd.concat(
            map(pd.read_csv, sorted(agent_dir.glob("*.csv"))), ignore_index=True
        )
        assert list(log) == list(CAB_TRIALS.columns)[1:]
        assert log.equals(log.sort_values(["testing", "trial"]))

    (tmp_path / "cab_trials.csv").symlink_to(export_dir)
    reloaded_df = read_table(spark, str(tmp_path), CAB_TRIALS)
    without_params_df = reloaded_df.drop("parameters")
    assert_same_rows(without_params_df, exported_df.select(without_params_df.columns))
    rate_cols = "agent_id", "testing", "trial", "epsilon", "alpha"
    assert_same_rows(
        expand_trials(reloaded_df).select(*rate_cols), exported_df.select(*rate_cols)
    )

    assert main(["trial-report", str(tmp_path), str(tmp_path / "report")]) == 0
    trial_counts = to_pandas(exported_df).groupby("agent_id").size()
    rejected_agents = pd.read_parquet(
        local(spark, tmp_path / "report" / "refused_agents")
    )
    assert (
        sorted(rejected_agents["agent_id"])
        == trial_counts.index[trial_counts < 10].tolist()
        != []
    )


def test_missing_agent_id_is_derived_from_trial_log_filename(spark, tmp_path):
    logs_dir = tmp_path / "cab_trials.csv"
    logs_dir.mkdir()
    for name in ("17.csv", "tuned.csv"):
        (logs_dir / name).write_text(
            ",".join(list(CAB_TRIALS.columns)[1:])
            + '\n1,True,{},9,4,1.5,"{0: 5, 1: 0}",1\n'
        )
    trials = to_pandas(expand_trials(read_table(spark, str(tmp_path), CAB_TRIALS)))
    assert 17 in set(trials["agent_id"]) and trials["good"].tolist() == [5, 5]


def test_action_value_reports_start_with_header(spark, tiny, tmp_path):
    blocks = to_pandas(action_value_report(spark, tiny, str(tmp_path)), "block")
    for agent_id, agent_blocks in blocks.groupby("agent_id"):
        [file] = (
            local(spark, tmp_path / "value_reports") / f"agent_id={agent_id}"
        ).glob("*.txt")
        header, body = file.read_text().split("\n\n", 1)
        assert f"agent {agent_id}" in header and body == "".join(
            agent_blocks["block"] + "\n\n"
        )


@pytest.mark.parametrize("streamed", [False, True])
def test_landing_files_are_loaded_exactly_once(spark, tmp_path, streamed):
    landing_dir = tmp_path / "spend"
    output_dir = str(tmp_path / "loaded")
    landing_dir.mkdir()

    def load():
        if streamed:
            run_available_now(
                load_new_files(spark, str(landing_dir), SPEND_FEED, output_dir)
            )
        else:
            assert main(["load-spend", str(tmp_path), output_dir]) == 0

    # The malformed line is synthetic test data.
    (landing_dir / "a.csv").write_bytes(
        f"{SPEND_HEADER}\r\n1,1,10,1,1,1,1,1\r\n\n1,1,broken\r\n".encode()
    )
    load()
    (landing_dir / "b.csv").write_text(f"{SPEND_HEADER}\n\n" + "1,1,20,1,1,1,1,1\n" * 2)
    load()
    load()
    accepted_df = (
        read_loaded_lines(spark, SPEND_FEED, output_dir)
        .where("accepted")
        .select("fresh", "line_no")
    )
    assert sorted(accepted_df.collect()) == [(10, 2), (20, 3), (20, 4)]
    assert spark.read.parquet(f"{output_dir}/quarantine").drop("file_id").collect() == [
        (4, "1,1,broken\r")
    ]


def test_upserts_are_consistent_across_snapshots_and_retries(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["key"], snapshot_every=2)
    for version, changes in [
        (0, {1: 1, 2: 1}),
        (1, {2: 2, 3: 2}),
        (2, {1: 3}),
        (2, {1: 3}),
        (3, {3: None}),
    ]:
        table.upsert(
            create_inline_table(spark, changes.items(), "key int, value int"), version
        )
    assert dict(table.read(spark).collect()) == {1: 3, 2: 2, 3: None}
    assert dict(table.read(spark, 1).collect()) == {1: 1, 2: 2, 3: 2}


def land_out_of_order(steps_df, landing_dir: str):
    """Write two overlapping, unordered batches to simulate late and duplicate steps, yielding a stream after each."""
    for condition in (
        "pmod(hash(tick, trial), 3) < 2",
        "pmod(hash(tick, trial), 3) > 0",
    ):
        steps_df.where(condition).write.mode("append").parquet(landing_dir)
        yield read_landing_stream(steps_df.sparkSession, landing_dir, CAB_STEPS)


def run_with_upsert_failure(monkeypatch, job, after_writing: bool) -> None:
    original_upsert = UpsertTable.upsert

    def failing_upsert(*args):
        if after_writing:
            original_upsert(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        run_available_now(job())


def test_trial_totals_resume_after_a_failed_batch(spark, odd, tmp_path, monkeypatch):
    store_dir = str(tmp_path / "store")
    streams = land_out_of_order(
        read_table(spark, odd, CAB_STEPS), str(tmp_path / "landing")
    )
    run_available_now(upsert_trial_totals(next(streams), store_dir))
    stream_df = next(streams)
    run_with_upsert_failure(
        monkeypatch,
        lambda: upsert_trial_totals(stream_df, store_dir),
        after_writing=True,
    )
    run_available_now(upsert_trial_totals(stream_df, store_dir))
    totals_df = (
        get_totals_table(store_dir).read(spark).drop("initial_deadline", "epsilon")
    )
    assert_same_rows(totals_df, run_sql(sql.TRIAL_TOTALS, odd))


def test_action_value_merge_recovers_from_partial_failure_and_is_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    (steps_df, agents_df), store = read_steps_and_agents(spark, odd), ActionValueStore(
        str(tmp_path / "store")
    )
    streams = land_out_of_order(steps_df, str(tmp_path / "landing"))
    run_available_now(upsert_action_values(next(streams), agents_df, store))
    stream_df = next(streams)
    run_with_upsert_failure(
        monkeypatch,
        lambda: upsert_action_values(stream_df, agents_df, store),
        after_writing=False,
    )
    run_available_now(upsert_action_values(stream_df, agents_df, store))
    assert_same_rows(
        explode_action_values(store.states(spark)), run_sql(sql.ACTION_VALUES, odd)
    )
    store.merge(steps_df.where("tick < 3"), agents_df)
    assert_same_rows(
        explode_action_values(store.states(spark)), run_sql(sql.ACTION_VALUES, odd)
    )


def test_trial_totals_are_complete_with_one_file_per_batch(spark, odd, monkeypatch):
    """Each input file contains steps from every day, so events arrive out of order across micro-batches."""
    monkeypatch.setattr(landing_folders, "FILES_PER_BATCH", 1)
    assert_same_rows(stream_trial_totals(spark, odd), run_sql(sql.TRIAL_TOTALS, odd))


def test_single_agent_merge_reads_only_one_bucket(spark, odd, tmp_path, monkeypatch):
    (steps_df, agents_df), store = read_steps_and_agents(spark, odd), ActionValueStore(
        str(tmp_path)
    )
    store.merge(steps_df.where("agent_id != -1 OR tick > 9"), agents_df)
    scanned_buckets = set()
    original_read = BucketedLog.read

    def spy_read(*args):
        df = original_read(*args)
        scanned_buckets.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(BucketedLog, "read", spy_read)
    store.merge(steps_df.where("agent_id = -1 AND tick <= 9"), agents_df)
    assert (
        len(scanned_buckets)
        == 1
        < len(list(tmp_path.glob("states/edition-000000-*/bucket=*")))
    )
    assert_same_rows(
        explode_action_values(store.states(spark)), run_sql(sql.ACTION_VALUES, odd)
    )
