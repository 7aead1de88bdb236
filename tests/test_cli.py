"""End-to-end tests for each CLI subcommand, from arguments to output table."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickledger.cli import main
from clickledger.plans.inputs import restore_click_files
from clickledger.schemas import SCHEMAS
from clickledger.sources.store import TableStore

# Maps each command to a table it must populate. {out} is a new directory; {own} is a warehouse modified in place.
COMMANDS = {
    "validate {csv} {out}": "line_counts",
    "refresh {csv} {out} --period month --min-accepted-share 0.1": "traffic",
    "load-clicks {click_log} {own}": "conversions_changes",
    "consolidate {csv} {out}": "file_columns",
    "csv-conversions {csv} {out}": "daily_conversions",
    "append {traffic} {out} traffic": "traffic",
    "compact {own}": "traffic",
    "repair {data} {out}": "id_map",
    "append-conversions {conversion_updates} {own} --batch-id monday": "appended_conversions",
    "upsert-conversions {conversion_updates} {own}": "applied_changes",
    "dedup-clicks {click_log} {out}": "clicks",
    "dashboard {data} {out} --start 2025-04-01 --verticals Tech": "top_partners",
    "quarantine {data} {out}": "checked_fact",
    "backfill-partner-days {data} {out} --start 2025-06-01 --max-months 1": "partner_days",
    "train-propensity {click_log} {out} --cutoff 2025-07-28": "scores",
    "train-recommendations {click_log} {out} --cutoff 2025-07-28": "recommendations",
    "train-impressions {data} {out} --cutoff 2025-06-01": "estimates",
    "train-screening {trial_clicks} {source_audits} {out} --cutoff 2025-08-21": "scores",
    "train-clusters {data} {out}": "profiles",
    "stream-csv {csv} {out}": "clicks",
    "stream-traffic {click_log} {out}": "daily_traffic",
    "stream-dedup {click_log} {out} --files-per-batch 1": "first_deliveries",
    "stream-visits {click_log} {out}": "closed_visits",
    "stream-partner-kpis {click_log} {data} {out}": "partner_windows",
    "stream-changes {conversion_updates} {own}": "campaign_totals",
    "stream-budget-alerts {conversions} {campaign_plans} {out}": "budget_alerts",
    "stream-fact {traffic} {conversions} {data} {out}": "matched_fact",
}


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory) -> dict[str, str]:
    table_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in SCHEMAS}
    for name, table_dir in table_dirs.items():
        shutil.copy(f"{awkward_dir}/{name}.parquet", table_dir)
    return {
        **table_dirs,
        "data": awkward_dir,
        "csv": restore_click_files(spark, awkward_dir),
    }


@pytest.fixture(scope="module")
def outputs(inputs, tmp_path_factory):
    def run_command(command: str, output_dir: str) -> str:
        if "{own}" in command:
            main(["publish", inputs["data"], output_dir])
        main(
            [
                arg.format(out=output_dir, own=output_dir, **inputs)
                for arg in command.split()
            ]
        )
        return output_dir

    with ThreadPoolExecutor(6) as pool:
        return {
            command: pool.submit(
                run_command, command, str(tmp_path_factory.mktemp("out"))
            )
            for command in COMMANDS
        }


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_populates_output_table(spark, outputs, command):
    assert (
        not TableStore(spark, outputs[command].result())
        .read(COMMANDS[command])
        .isEmpty()
    )


def test_quality_alerts_are_plain_parquet(spark, inputs, tmp_path):
    main(
        [
            "stream-quality-alerts",
            inputs["traffic"],
            inputs["conversions"],
            inputs["data"],
            str(tmp_path),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "quality_alerts")).isEmpty()


def test_results_are_printed_or_written_to_parquet(
    spark, awkward_dir, tmp_path, capsys
):
    main(["summary", awkward_dir])
    assert "top_roi" in capsys.readouterr().out
    main(["query", "totals", awkward_dir, "--output", str(tmp_path / "totals")])
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 1
