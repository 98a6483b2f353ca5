"""Shared fixtures for the Spark session, lakes and test data directories."""

from __future__ import annotations

import os
import uuid

import pytest

from tests.awkward_tables import generate_edge_case_rows, write_data_folder
from tests.support import data_folder, start_spark
from wishlake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_spark(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(awkward_dir, empty_dir):
    """Return the directories of the standard, edge-case and empty datasets."""
    return [data_folder("sf0.01"), awkward_dir, empty_dir]


@pytest.fixture
def set_jvm_zone(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    yield lambda name: timezone_class.setDefault(timezone_class.getTimeZone(name))
    timezone_class.setDefault(original_timezone)
