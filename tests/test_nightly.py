"""The nightly run with commands that fail; their tables are made up."""

import logging

from tableprep.plans.nightly import COMMANDS, command_table, run_commands
from tests.conftest import tables


def failing(spark, folder):
    return spark.sql("SELECT raise_error('made-up cause') AS x")


def test_a_failed_command_keeps_its_table_and_the_others_run(spark, scratch, caplog):
    folder, some = tables("odd"), {name: COMMANDS[name] for name in ("cars", "farm-data", "generic-foods")}
    first = {r["command"]: tuple(r)[1:] for r in run_commands(spark, folder, scratch, some).collect()}
    assert all(status == "ok" and written == command_table(spark, scratch, name).count() for name, (_, written, status) in first.items())
    with caplog.at_level(logging.ERROR):
        second = run_commands(spark, folder, scratch, some | {"cars": ("car_specs", failing), "never": ("car_specs", failing)}).collect()
    assert {r["command"]: tuple(r)[1:] for r in second} == first | {name: (first["cars"][0], None, "failed") for name in ("cars", "never")}
    assert "made-up cause" in caplog.text and "cars" in caplog.text
    assert command_table(spark, scratch, "cars").count() == first["cars"][1] and command_table(spark, scratch, "never") is None
    again = {r["command"]: tuple(r)[1:] for r in run_commands(spark, folder, scratch, some).collect()}
    assert again == first
