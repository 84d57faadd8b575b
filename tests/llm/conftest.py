import pyarrow.parquet as pq
import pytest

from postflow.llm.corpus import get_tokenizer_path


@pytest.fixture(scope="session")
def corpus(sample):
    """Return a function that reads a sample corpus table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample.path}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def byte_tokenizer():
    return get_tokenizer_path("byte_bpe_50k.json")
