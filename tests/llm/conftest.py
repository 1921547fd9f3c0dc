"""Fixtures for creating per-test data directories."""

import pytest


@pytest.fixture
def folder_with(tmp_path_factory):
    """Provide a function that writes DataFrames to a new data directory and returns its path."""

    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(str(data_dir / f"{name}.parquet"))
        return str(data_dir)

    return write_tables
