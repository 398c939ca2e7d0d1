import pytest

from rowtide import Table
from rowtide.plans.shop import ORDERS, STOCK_LEVELS
from rowtide.tables import FLATTENED, get_common_keys, tables_from_json


def test_topic_combines_server_namespace_and_table_name():
    assert STOCK_LEVELS.topic == "dbserver1.inventory.stock_levels"


def test_table_definitions_are_parsed_from_json():
    (table,) = tables_from_json(
        '[{"name": "bins", "columns": {"site": "string", "n": "int"}, "keys": ["site"], "wire": "flattened"}]'
    )
    assert (table.key_columns, table.value_columns, table.wire) == (
        {"site": "string"},
        {"n": "int"},
        FLATTENED,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"name": "../up"},
        {"keys": []},
        {"keys": ["missing"]},
        {"wire": "xml"},
        {"columns": {"id": "int", "a.b": "int"}},
        {"columns": {"id": "int", "_cdc_op": "string"}},
    ],
    ids=str,
)
def test_invalid_table_definition_is_rejected(mistake):
    with pytest.raises(ValueError):
        Table(**{"name": "things", "columns": {"id": "int"}, **mistake})


def test_get_common_keys_rejects_mismatched_key_columns():
    with pytest.raises(ValueError, match="same key columns"):
        get_common_keys([ORDERS, STOCK_LEVELS])
