"""Test the CLI end to end, from loading exports to writing reports."""

import json

import pytest

from qavault.cli import main
from qavault.sources.warehouse import Warehouse
from tests.support.compare import rows_of


@pytest.fixture
def run(spark, capsys):
    def run_command(name, *flags, status=0, **options):
        pairs = [
            (f"--{key.replace('_', '-')}", str(value)) for key, value in options.items()
        ]
        assert main([name, *flags, *(arg for pair in pairs for arg in pair)]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_load_audit_report_and_reset(spark, run, small_exports, tmp_path):
    vault = tmp_path / "vault"
    reports = tmp_path / "reports"
    assert "|hub_user|0|" in run("create", vault=vault)
    stdout = run(
        "load", "--tag-links", source=small_exports, vault=vault, load_date="2024-01-01"
    )
    assert "|link_post_tag|5|" in stdout
    run("audit", vault=vault)
    assert "|popular_tags|2|" in run("reports", vault=vault, output=reports, limit=2)
    statement = "SELECT usage_count FROM popular_tags WHERE tag_name = :tag"
    assert "|3|" in run(
        "sql", vault=reports, statement=statement, parameters='{"tag": "a"}'
    )
    connection = tmp_path / "connection.json"
    connection.write_text(json.dumps({"url": "jdbc:derby:memory:cli;create=true"}))
    run("publish", vault=vault, connection=connection)
    run("publish", "--keys", vault=vault, connection=connection)
    assert "|hub_user|0|" in run("reset", vault=vault)


def test_dashboard_metrics_and_single_queries(
    spark, run, small_exports, odd_dir, tmp_path
):
    output = tmp_path / "output"
    paths = dict(source=small_exports, vault=tmp_path / "vault", output=output)
    assert "|3.0|65.0|" in run("dashboard", **paths, load_date="2024-01-01T06:00")
    assert "|post_metrics|85|" in run("metrics", source=odd_dir, output=output)
    run("run", "most_edited_posts", source=odd_dir, save_to=output)
    assert len(rows_of(Warehouse(spark, output).read("most_edited_posts"))) == 10


def test_single_export_load_and_query_options(spark, run, odd_dir, tmp_path):
    vault = tmp_path / "vault"
    stdout = run(
        "load", only="tags.csv", source=odd_dir, vault=vault, load_date="2024-01-01"
    )
    assert "|hub_tag|25|" in stdout and "|hub_user|0|" in stdout
    run("run", "post_upsert", source=odd_dir, location=vault, deliveries=1)
    assert "/current_posts/" in run("compact", vault=vault)
    assert "|current_posts|88|" in run("tables", vault=vault)


def test_loads_entities_declared_in_json_file(run, odd_dir, tmp_path):
    declarations = tmp_path / "entities.json"
    declarations.write_text(
        '[{"entity": "customer", "source": "customer", "key": "c_custkey"}]'
    )
    paths = dict(source=odd_dir, vault=tmp_path / "vault", declarations=declarations)
    assert "|hub_customer|25|" in run("load-declared", **paths, load_date="2024-01-01")


def test_failures_log_message_and_return_nonzero_exit_code(
    run, vault_copy, tmp_path, caplog
):
    run(
        "load",
        source=tmp_path,
        vault=vault_copy.location,
        load_date="2024-01-01",
        status=1,
    )
    vault_copy.append("hub_tag", vault_copy.read("hub_tag"))
    run("audit", vault=vault_copy.location, status=1)
    assert "has neither users.csv" in caplog.text
    assert "hub_tag: unique on tag_hk fails for 8 rows" in caplog.text


def test_restore_diff_and_repair(run, odd_dir, tmp_path):
    corrupt = tmp_path / "damaged"
    repaired = tmp_path / "repaired"
    assert "|hub_user|14|" in run("restore", source=odd_dir, vault=corrupt)
    assert "|added|" in run("diff", source=odd_dir, vault=corrupt)
    assert "|hub_badge|unique|" in run("repair", vault=corrupt, output=repaired)
    run("audit", vault=repaired)
