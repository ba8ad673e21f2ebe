from __future__ import annotations

import pytest

from tests.llm.corpora import BENCHMARK, EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def corpora(archives, tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty corpus directories, keyed by name."""
    return {
        "sample": archives["sf0.01"],
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, BENCHMARK
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], []),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, corpora) -> str:
    return corpora[request.param]
