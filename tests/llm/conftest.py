import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_bank) -> str:
    """Return the sample corpus directory, which is shared with the sample banking dataset."""
    return sample_bank
