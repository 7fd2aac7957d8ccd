import pytest

from tests.support import (
    make_delivery_rows,
    create_envelopes_df,
    payload,
    collect_sorted_rows,
)
from waybill.cli import main
from waybill.queries.dataset import RUN_TIME, generate_database_name
from waybill.sources.csv_files import write_csv

STREAMS_TOML = """
[streams.orders]
target = "orders"
fields = { id = "integer", value = "text" }
mode = "upsert_latest"
key = ["id"]
"""


@pytest.fixture
def database():
    return generate_database_name()


@pytest.fixture
def config(database, tmp_path):
    config_path = tmp_path / "exchange.toml"
    config_path.write_text(
        f'database = "{database}"\nlocation = "{tmp_path}/exchange"\n{STREAMS_TOML}'
    )
    return config_path


def test_files_are_landed_checked_and_imported(spark, database, config, tmp_path):
    input_dir = str(tmp_path / "drop")
    write_csv(
        create_envelopes_df(
            spark, make_delivery_rows(1, {("orders", "k"): [payload(7, "tea")]})
        ),
        input_dir,
    )
    assert main(["import", str(config)]) == 1
    assert main(["land", str(config), input_dir]) == 0
    assert main(["check", str(config)]) == 0
    assert main(["import", str(config), "--run-time", str(RUN_TIME)]) == 0
    orders_df = spark.sql(
        f"SELECT insert_time, id, value, wf_key, wf_id FROM {database}.orders"
    )
    assert collect_sorted_rows(orders_df) == [(RUN_TIME, 7, "tea", "k", 1)]


def test_load_csv_aggregates_with_inferred_types(spark, database, config, tmp_path):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text("shop,amount\n1,2\n1,3\n2,\nshort\n")
    options = [
        "--columns",
        "shop=string",
        "amount",
        "--group",
        "shop",
        "--aggregate",
        "amount=sum",
    ]
    assert main(["load-csv", str(config), str(csv_path), "sales", *options]) == 0
    assert collect_sorted_rows(spark.table(f"{database}.sales"), "shop", "amount") == [
        ("1", 5),
        ("2", 0),
    ]


@pytest.mark.parametrize("table", ["Envelopes", "orders"])
def test_load_csv_cannot_overwrite_exchange_tables(spark, config, table):
    with pytest.raises(SystemExit, match="2"):
        main(["load-csv", str(config), str(config), table, "--columns", "line"])


@pytest.mark.parametrize(
    ("right", "wrong"), [("upsert_latest", "merge"), ("key =", "keys =")]
)
def test_invalid_config_exits_before_any_write(config, right, wrong):
    config.write_text(config.read_text().replace(right, wrong))
    with pytest.raises(SystemExit, match="2"):
        main(["import", str(config)])
    assert list(config.parent.iterdir()) == [config]
