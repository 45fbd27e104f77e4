import random

import pytest

from foldwise.storage import checkpoint_dataframe
from tests.llm.texts import make_edge_case_documents


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def awkward(spark):
    return checkpoint_dataframe(make_edge_case_documents(spark))


@pytest.fixture(scope="session")
def nothing(awkward):
    return awkward.limit(0)
