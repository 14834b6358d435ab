import pytest

from auditcast.llm import linking
from auditcast.operators import joins
from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs trigger salted joins, core detection and group tiling."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(linking, "BLOCK_NODES", 16)
    monkeypatch.setattr(linking, "BLOCK_VALUES", 2000)
    monkeypatch.setattr(linking, "CROWD_NODES", 12)
