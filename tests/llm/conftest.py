import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpora.write_tables(
        tmp_path_factory.mktemp("awkward-corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    tables = {
        name: table.slice(0, 0)
        for name, table in corpora.make_edge_case_tables().items()
    }
    return corpora.write_tables(tmp_path_factory.mktemp("empty-corpus"), tables)
