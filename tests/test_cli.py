import json
from pathlib import Path

import pytest

from shelfrank.cli import main
from shelfrank.jobs.file_run import read_file_history
from shelfrank.schemas import ADVERTISERS
from shelfrank.sources.tables import Tables
from tests.support import assert_same_rows

LOOKUP_ARGS = "--data {out} --location advertiser_ids={data}/advertiser_ids.parquet --today 2024-05-10"
HISTORY_COLUMNS = ("model", "advertiser_id", "product_id", "date", "score")


@pytest.fixture
def shelfrank(example, output, capsys):
    def run_cli(command, status=0):
        assert main(command.format(data=example.folder, out=output).split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_lookups_return_daily_run_and_backfill_results(shelfrank):
    shelfrank("daily --data {data} --output {out} --run-date 2024-05-10 --depth 1")
    shelfrank(
        "backfill --data {data} --output {out} --run-dates 2024-05-03..2024-05-04"
    )
    stdout = shelfrank(
        f"recommendations {LOOKUP_ARGS} --advertiser A --model top_ctr_df"
    )
    assert json.loads(stdout) == [
        {"product_id": "p3", "model": "top_ctr_df", "ctr": 2.0}
    ]
    stdout = shelfrank(f"history {LOOKUP_ARGS} --advertiser A --model top_product_df")
    assert [entry["count"] for entry in json.loads(stdout)] == [3, 1]
    assert "unknown model" in shelfrank(
        f"history {LOOKUP_ARGS} --advertiser Z --model best", status=1
    )
    assert (
        len(
            json.loads(shelfrank("stats --data {out} --today 2024-05-10"))[
                "advertisers"
            ]
        )
        == 2
    )


def test_saved_summaries_and_models_are_used_by_later_commands(
    spark, shelfrank, output
):
    shelfrank(
        "summarize-views --data {data} --output {out} --dates 2024-05-01..2024-05-09"
    )
    shelfrank(
        "count-products --saved {out} --dates 2024-05-02..2024-05-03 --output {out}/counted"
    )
    assert_same_rows(spark.read.parquet(f"{output}/counted"), [("A", 2, 2)])

    date_args = "--training-days 2024-05-02..2024-05-03 --test-days 2024-05-10"
    shelfrank("train --learner next-day --data {data} --output {out} " + date_args)
    shelfrank(
        "rank-learned --data {data} --saved {out} --dates 2024-05-10 --output {out}/lists"
    )
    rankings = spark.read.parquet(f"{output}/lists")
    assert rankings.count() == 7
    assert_same_rows(
        rankings,
        Tables(spark, output).as_stored("predictions").select(*rankings.columns),
    )


def test_commands_clean_up_scratch_dirs_and_preserve_unrelated_paths(
    spark, shelfrank, output
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_paths = [checkpoint_dir / "other-job", Path(output, "notes")]
    for path in unrelated_paths:
        path.mkdir(parents=True)
    for command in ("compact", "report --kind ctr", "stats --today 2024-05-10"):
        shelfrank(command + " --data {data} --output {out}")
    assert not list(checkpoint_dir.glob("shelfrank-*"))
    assert all(path.exists() for path in unrelated_paths)
