from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def small_sample_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def corpus_database(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create(name)
        yield connection
