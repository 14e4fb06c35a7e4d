"""End-to-end CLI tests, from landing files to output tables."""

from pathlib import Path

import pytest

from flightlake.cli import main
from flightlake.queries.catalog import all_queries
from tests.comparison import assert_rows_equal
from tests.made_up import HOUR, make_response


@pytest.fixture
def options(spark, tmp_path: Path, monkeypatch) -> list[str]:
    """Create a two-response landing file and a registry CSV; return CLI options for them and the lake."""
    monkeypatch.setattr("flightlake.cli.build_session", lambda: spark)
    monkeypatch.chdir(tmp_path)
    Path("landing").mkdir()
    lines = [
        make_response(0, 0, "a")["payload"],
        make_response(0, HOUR, "b")["payload"],
    ]
    Path("landing/log.jsonl").write_text("\n".join(lines))
    Path("registry.csv").write_text("icao24,model\na,Swift\n")
    paths = {"lake": "lake", "snapshots": "landing", "registry": "registry.csv"}
    return [
        "--one-per-line",
        *[f"--{name}={tmp_path / path}" for name, path in paths.items()],
    ]


@pytest.mark.parametrize(
    ("command", "width"),
    [(["run"], 28), (["run", "--layout=standard"], 20), (["bulk"], 16)],
)
def test_run_publishes_gold(lake, options, command, width):
    main([*command, *options])
    gold_df = lake.gold_states.read()
    assert len(gold_df.columns) == width
    assert_rows_equal(gold_df.select("icao24", "model"), [("a", "Swift"), ("b", None)])


def test_streaming_ingest_continues_from_batch_run(lake, options, capsys):
    main(["audit", *options])
    assert "aircraft_unmatched" in capsys.readouterr().out

    Path("landing/next.jsonl").write_text(make_response(0, 0, "c")["payload"])
    main(["ingest", *options[:-1]])
    main(["compact", options[1]])
    assert_rows_equal(lake.read_hours().select("icao24"), zip("abc"))

    main(["status", options[1]])
    output = capsys.readouterr().out.replace(" ", "")
    assert (
        output.count("rewrote1hours") == 2 and "|2024-02-29-00|2|2|1|false|" in output
    )


def test_invalid_input_exits_with_message_instead_of_traceback(options):
    Path("registry.csv").write_text("icao24,model\n")
    with pytest.raises(SystemExit, match="the registry download has no rows"):
        main(["run", *options])


def test_queries_are_listed_and_run_by_name(spark, options, odd_dir, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    main(
        [
            "query",
            "top_countries",
            f"--data={odd_dir}",
            f"--output={tmp_path / 'result'}",
        ]
    )
    expected = all_queries()["top_countries"](spark, odd_dir)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), expected)
