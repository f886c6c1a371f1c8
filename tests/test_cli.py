import json

from martkit import cli
from martkit.queries import exports
from martkit.sources.parquet import ParquetWarehouse
from martkit.tables import ACCOUNT, DEAL, DELIVERED_FILES, LOAN_MART, PRODUCT


def run(capsys, *args) -> tuple[int, dict]:
    exit_code = cli.main([str(arg) for arg in args])
    return exit_code, json.loads(capsys.readouterr().out or "{}")


def test_nightly_loads_files_from_inbox(spark, empty_dir, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    root = tmp_path / "warehouse"
    inbox.mkdir()
    (inbox / "deal_info.csv").write_text(
        ",".join(DEAL.columns) + "\n1,007,,5.50,,,,,2,,2024-03-01,,\n"
    )
    command = (
        "nightly",
        "--warehouse",
        root,
        "--exports",
        empty_dir,
        "--inbox",
        inbox,
        "--cleanup",
        "purge",
    )
    exit_code, metrics = run(capsys, *command)
    assert (exit_code, metrics["failed_jobs"], metrics["client_rows"]) == (
        1,
        ["loans"],
        0,
    )
    assert ParquetWarehouse(spark, root).read(DEAL).count() == 1

    (inbox / "product_info.csv").write_text(
        ",".join(PRODUCT.columns) + "\n2,Ипотека,,\n2,Вклад,,\n", "windows-1251"
    )
    exit_code, metrics = run(capsys, *command, "--key", "rd_product=product_rk")
    assert (
        exit_code,
        metrics["deals_added"],
        metrics["products_added"],
        metrics["strategy"],
    ) == (0, 0, 1, "full")
    (row,) = ParquetWarehouse(spark, root).read(LOAN_MART).collect()
    assert (row.deal_number, row.product_name) == ("007", "Ипотека")


def test_command_fails_on_missing_table(spark, tmp_path, capsys):
    table_location = f"dm_client={tmp_path / 'nowhere'}"
    assert run(
        capsys,
        "clients",
        "--warehouse",
        tmp_path,
        "--at",
        table_location,
        "--cleanup",
        "purge",
    ) == (1, {})


def test_append_compact_and_query(spark, messy_dir, tmp_path, capsys):
    accounts_path = f"{messy_dir}/rd_account.parquet"
    for _ in range(2):
        assert run(
            capsys, "append", "--warehouse", tmp_path, "rd_account", accounts_path
        ) == (0, {})
    assert run(capsys, "compact", "--warehouse", tmp_path, "rd_account") == (0, {})
    (folder,) = ParquetWarehouse(spark, tmp_path).folders(ACCOUNT)
    assert (
        spark.read.parquet(folder).count()
        == 2 * spark.read.parquet(accounts_path).count()
    )
    assert run(
        capsys, "query", "loan_load_strategy", messy_dir, "--output", tmp_path / "out"
    ) == (0, {})
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
