import json

from starmart import cli


def test_daily_command_loads_and_refuses(spark, sf0001, scratch, capsys):
    code = cli.main(["daily", "--tables", sf0001, "--warehouse", scratch + "/wh", "--batch-date", "2026-06-30", "--master", "local[2]"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and out["status"] == "loaded" and out["load_date"] == "2026-07-01"
    code = cli.main(["daily", "--tables", sf0001, "--warehouse", scratch + "/wh", "--batch-date", "2026-03-18", "--master", "local[2]"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 2 and out["status"] == "refused" and out["failed_checks"] == ["dq_required_fields_present"]
