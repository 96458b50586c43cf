import pytest

from draftlake import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_runs_job_with_options_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["peek_batch", small_dir, "--set", "batch_size=3", "--save-to", output_path]
    )
    assert spark.read.parquet(output_path).count() == 6


def test_rejects_unknown_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["peek_batch", small_dir, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


@pytest.mark.parametrize("job", [[], ["build_dataset"], ["approx_popular_trios"]])
def test_help_is_shown(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*job, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
