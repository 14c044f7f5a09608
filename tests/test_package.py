"""The public packages import and export what they list."""

import importlib

import pytest

PACKAGES = ["tableprep", "tableprep.functions", "tableprep.sources", "tableprep.operators"]


@pytest.mark.parametrize("name", PACKAGES)
def test_exports_exist(name):
    module = importlib.import_module(name)
    for symbol in module.__all__:
        if name == "tableprep":
            importlib.import_module(f"tableprep.{symbol}")
        else:
            assert hasattr(module, symbol), symbol


def test_command_list_matches_parser():
    from tableprep.cli import COMMANDS, parser

    choices = parser()._actions[1].choices
    assert set(choices) == set(COMMANDS) | {"complex-file"}
