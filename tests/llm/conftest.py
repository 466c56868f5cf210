import pytest

from landfall.llm.queries import read_corpus_table
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def corpus(spark, learning_dir):
    return read_corpus_table(spark, learning_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
