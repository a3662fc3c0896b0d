"""Shared Spark session fixture and dataset parametrization for the tests."""

from __future__ import annotations

import os

import pytest

from tallyfit.session import get_session
from tests.helpers import SESSION_SETTINGS

DEFAULT_DATASETS = ["sf0.001", "awkward"]


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        help="data for the query tests: folders in TEST_DATA_DIR, or made-up sets, comma-separated",
    )


def pytest_generate_tests(metafunc):
    """Parametrize ``data_dir`` from ``--data``, or the defaults plus the module's ``MORE_DATA``."""
    if "data_dir" in metafunc.fixturenames:
        data_option = metafunc.config.getoption("--data", None)
        default_datasets = DEFAULT_DATASETS + getattr(metafunc.module, "MORE_DATA", [])
        datasets = data_option.split(",") if data_option else default_datasets
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    return get_session("local[*]", SESSION_SETTINGS | checkpoint_conf)
