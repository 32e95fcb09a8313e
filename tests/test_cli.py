import pytest

from linktime import cli
from linktime.queries.catalog import all_queries


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""

    def run_command(command_line):
        argv = [
            arg.format(data=small_dir, out=tmp_path) for arg in command_line.split()
        ]
        args = cli.build_parser().parse_args(argv)
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_trained_model_can_be_used_for_scoring(spark, run, tmp_path):
    inputs = "{data}/link_metadata.parquet {data}/traversals.parquet"
    stdout = run(f"network {inputs} 300 --levels 1 --learner linear --output {{out}}")
    assert "rmse" in stdout and "intercept" in stdout

    (run_dir,) = tmp_path.glob("network-linear-*")
    run(f"score {inputs} --model {run_dir}/model --output {{out}}/scores")
    scores_df, predictions_df = map(
        spark.read.parquet, (f"{tmp_path}/scores", f"{run_dir}/predictions")
    )
    assert scores_df.count() == predictions_df.count() > 0


def test_hourly_job_prints_reports(run):
    stdout = run(
        "hourly {data}/hourly_typed.parquet --format parquet --normalize --output {out}"
    )
    assert "coefficients" in stdout and "Predictedtraveltime" in stdout


def test_query_output_is_not_truncated_to_display_limit(spark, run, tmp_path):
    run("query window_travel_time {data} --output {out}/labels")
    assert spark.read.parquet(f"{tmp_path}/labels").count() > cli.MAX_DISPLAY_ROWS


def test_deliver_merges_input_batch(run):
    stdout = run(
        "deliver latest-predictions {data}/past_predictions.parquet --output {out}"
    )
    assert "boosted" in stdout


def test_deliver_is_idempotent_for_equivalent_paths(run, tmp_path):
    for suffix in ("", "/"):
        run(
            f"deliver window-stats {{data}}/traversals.parquet{suffix} --levels 0 --output {{out}}"
        )
    assert len(list(tmp_path.glob("summaries/commits/*.json"))) == 1


def test_alerts_require_link_metadata(run):
    with pytest.raises(ValueError, match="needs --metadata"):
        run("follow alerts {data} --output {out}")


def test_every_query_is_listed_with_description(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert all(query.__doc__ for query in all_queries().values())
