import pytest

from rowtide.options import (
    Options,
    format_properties,
    parse_arguments,
    parse_properties,
)

# This password and the hosts below are made up for the tests.
SECRET = "made-up-word"


def test_keys_are_case_insensitive_and_later_values_take_precedence():
    options = Options({"maxEvents": "1", "user": "reader"}) | {"MAXEVENTS": "2"}
    assert (options["maxevents"], options["USER"], len(options)) == ("2", "reader", 2)


def test_table_option_overrides_global_option_and_blank_unsets_it():
    options = Options(
        {
            "maxEvents": "100",
            "partitionBy": "id",
            "pollInterval": " ",
            "cdc.Orders_CT.maxEvents": "5",
            "cdc.orders_ct.partitionBy": "",
            "cdc.items_CT.paced": "true",
        }
    )
    tables = ["cdc.orders_CT", "cdc.items_CT"]
    orders, items = (dict(options.for_table(table, tables)) for table in tables)
    assert orders == {"maxEvents": "5"}
    assert items == {"maxEvents": "100", "partitionBy": "id", "paced": "true"}


@pytest.mark.parametrize(
    "settings",
    [
        {"password": SECRET},
        {"orders.PassWord": SECRET},
        {"accessToken": SECRET},
        {"url": f"jdbc:sqlserver://db.example;password={SECRET};encrypt=true"},
        {"url": f"jdbc:sqlserver://db.example;password={{a;{SECRET}}};encrypt=true"},
        {"url": f"jdbc:postgresql://db.example/shop?password={SECRET}&ssl=true"},
        {"url": f"jdbc:mysql://reader:{SECRET}@db.example/shop"},
        {"url": f"jdbc:oracle:thin:reader/{SECRET}@db.example:1521/shop"},
    ],
)
def test_secrets_are_masked_in_str_and_repr_but_values_are_preserved(settings):
    options = Options(settings)
    assert SECRET not in f"{options} {options!r}"
    assert "****" in repr(options)
    assert dict(options) == settings


def test_typed_options():
    options = Options({"on": " TRUE", "odd": "yes", "keys": "a, b", "blank": ""})
    assert (
        options.flag("on")
        and not options.flag("absent")
        and options.flag("blank", True)
    )
    assert options.names("keys") == ["a", "b"]
    with pytest.raises(ValueError, match="odd must be one of: true, false"):
        options.flag("odd")
    with pytest.raises(ValueError, match="blank is required"):
        options.require("blank")


def test_argument_value_can_contain_equals_signs():
    assert parse_arguments(["url=jdbc:x;a=b", "empty="]) == {
        "url": "jdbc:x;a=b",
        "empty": "",
    }


def test_malformed_argument_error_reports_position_without_leaking_secrets():
    with pytest.raises(ValueError, match="argument 2") as exc_info:
        parse_arguments(["password=", SECRET])
    assert SECRET not in str(exc_info.value)


def test_parses_properties_file_syntax():
    lines = [
        "# a comment",
        "  ! another",
        "url = jdbc:x;a=b",
        "colon: value",
        r"spaced\ name=caf\u00e9\t!",
        "query=SELECT 1 \\",
        "    FROM t",
        "blank=",
    ]
    assert parse_properties("\n".join(lines)) == {
        "url": "jdbc:x;a=b",
        "colon": "value",
        "spaced name": "café\t!",
        "query": "SELECT 1 FROM t",
        "blank": "",
    }


def test_properties_round_trip():
    settings = {"#a=b: c": " two\nlines\\", "path": "C:\\data\\ünï", "blank": ""}
    assert parse_properties(format_properties(settings)) == settings
