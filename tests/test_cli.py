"""The command line over a small log tree (records made up for the test)."""

import json

from tests.helpers import usage_line
from tokenlake.__main__ import main


def _tree(tmp_path):
    root = tmp_path / "logs"
    (root / "alpha").mkdir(parents=True)
    (root / "alpha" / "s1.jsonl").write_text(
        "\n".join(
            [
                usage_line("s1", "2026-11-01T10:00:00Z", 10, 500, 0, 450000),
                '{"type":"user"}',
                usage_line("s1", "2026-11-01T10:01:00Z", 10, 400, 440000, 20000),
            ]
        )
        + "\n"
    )
    return root


def test_report_prints_one_json_per_account(spark, tmp_path, capsys):
    assert main(["report", "--root", str(_tree(tmp_path)), "--account", "me"]) == 0
    out = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert len(out) == 1
    assert out[0]["total_turns"] == 2 and out[0]["sessions_over_400k"] == 1


def test_advice_and_series(spark, tmp_path, capsys):
    root = str(_tree(tmp_path))
    assert main(["advice", "--root", root]) == 0
    rules = {json.loads(line)["rule"] for line in capsys.readouterr().out.splitlines() if line.startswith("{")}
    assert "oversized_sessions" in rules
    assert main(["series", "--root", root, "--out", str(tmp_path / "series")]) == 0
    datasets = {json.loads(line)["dataset"] for line in capsys.readouterr().out.splitlines() if line.startswith("{")}
    assert "daily_tokens" in datasets


def test_missing_root_exits_1(spark, tmp_path):
    assert main(["report", "--root", str(tmp_path / "absent")]) == 1


def test_ingest_then_refresh_from_tables(spark, data_root, tmp_path, capsys):
    tables = f"{data_root}/sf0.001"
    out = str(tmp_path / "turns")
    assert main(["ingest", "--tables", tables, "--out", out]) == 0
    first = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert main(["refresh", "--tables", tables, "--out", out]) == 0
    second = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert first == second and sum(r["turns"] for r in first) > 0
    assert main(["report", "--tables", tables, "--as-of", "2026-12-01T00:00:00Z"]) == 0
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert reports
