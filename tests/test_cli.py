"""Tests for the CLI and its Spark session setup."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast import cli
from shelfcast.errors import SetupError
from shelfcast.plans.catalog import get_queries_by_name
from shelfcast.session import new_work_dir, get_shared_dir
from shelfcast.sources.table import Table
from tests.shops import HEADER, make_clean_history


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


def test_every_command_prints_help(run, capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            run(f"{command.__name__.replace('_', '-')} --help")
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    readme, query_docs = (
        (root / doc).read_text("utf-8") for doc in ("README.md", "docs/queries.md")
    )
    assert all(
        f"`{command.__name__.replace('_', '-')}`" in readme for command in cli.COMMANDS
    )
    assert all(
        f"| `{name}` | {query.__doc__} |" in query_docs
        for name, query in get_queries_by_name().items()
    )


def test_end_to_end_from_csv_history_and_json_request_to_order(spark, run, tmp_path):
    lines = [
        HEADER,
        *[",".join(map(str, row)) for row in make_clean_history(skus=3, days=200)],
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    item = {
        "sku": "S001",
        "promo_start": "2000-01-01",
        "promo_end": "2999-01-01",
        "discount": 30,
    }
    (tmp_path / "call.json").write_text(
        json.dumps({"items": [item], "forecast_days": 7})
    )
    for command_line in [
        "build-features --history ~/sales.csv --output ~/features",
        "export-table --table ~/features --output ~/export",
        "train-model --features ~/export/*/*.csv --store ~/models --max-trees 100 --cv-trees 1",
        "ingest-requests --bodies ~/call.json --output ~",
        "answer-requests --requests ~/requests --history ~/sales.csv --model ~/models --output ~",
    ]:
        assert run(command_line.replace("~", str(tmp_path))) == 0
    (response,) = Table(spark, f"{tmp_path}/responses").read().collect()
    assert len(response.forecast) == 7
    assert (
        response.order_quantity
        == round(response.total_forecast - response.actual_stock, 2)
        > 300
    )


def test_stream_processes_available_input_and_terminates(spark, run, odd_shop, out):
    assert (
        run(
            f"follow-request-traffic --requests {odd_shop}/forecast_req* --output {out}"
        )
        == 0
    )
    assert not Table(spark, f"{out}/traffic").read().isEmpty()


def test_query_command_prints_and_writes_result(spark, run, odd_shop, out, capsys):
    assert (
        run(
            f"query --name history_readiness_report --data-dir {odd_shop} --output {out}"
        )
        == 0
    )
    assert "few_skus" in capsys.readouterr().out
    assert Table(spark, out).read().count() == 8


def test_failure_prints_one_line_error_and_exits_nonzero(run, out, capsys):
    assert run(f"build-features --history {out}-nowhere --output {out}") == 1
    assert capsys.readouterr().err == f"shelfcast: Input not found: {out}-nowhere\n"


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
