import json

import pytest

from courtside import cli
from tests.building import make_document, event, make_game, write_landing_tables


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    rows = [make_game(1, 2, 1), make_game(2, 5, 6, home_conference_id=4)]
    return write_landing_tables(
        tmp_path / "in", schedules=rows, scoreboard_docs=[make_document(1, event("a"))]
    )


def test_refresh_then_show(source, tmp_path, capsys):
    config = tmp_path / "config.json"
    config.write_text(json.dumps({"source": source, "output_dir": f"{tmp_path}/out"}))

    assert cli.main(["refresh", str(config), "--only", "records"]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/out/wbb_records.json\t3\n"

    assert cli.main(["show", str(config), "wbb", "records"]) == 0
    printed_records = map(json.loads, capsys.readouterr().out.splitlines())
    assert [record["team_id"] for record in printed_records] == [2, 1, 6]

    assert cli.main(["show", str(config), "wbb", "scoreboard"]) == 1
    assert "run the refresh first" in capsys.readouterr().err


def test_job_accepts_options_and_saves_result(spark, source, tmp_path):
    options = [
        "--conference-id",
        "4",
        "--output",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/kept",
    ]
    assert cli.main(["standings_refresh", source, *options]) == 0
    assert (tmp_path / "out" / "records" / "wbb_2026_records.json").exists()
    saved_df = spark.read.parquet(f"{tmp_path}/kept/standings_refresh")
    assert [row.team_id for row in saved_df.collect()] == [5]


def test_user_errors_print_message_and_exit_nonzero(source, tmp_path, capsys):
    config = tmp_path / "config.json"
    config.write_text(json.dumps({"source": source, "output": "misspelled"}))
    assert cli.main(["refresh", str(config)]) == 1
    assert "not a valid configuration" in capsys.readouterr().err

    assert cli.main(["title_race", f"{tmp_path}/elsewhere"]) == 1
    assert "Nothing has landed" in capsys.readouterr().err
