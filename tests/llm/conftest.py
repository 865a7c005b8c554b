import pytest
import tokenizers

from stayline.llm import tables
from stayline.llm.queries import TOKENIZER_FILE, load_training_tokenizer
from stayline.llm.tokenizer import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return load_training_tokenizer()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    encoder = tokenizers.Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    encoder.encode_special_tokens = True
    return lambda text: encoder.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def large_tables(many_partitions, monkeypatch):
    """Simulate a corpus whose intermediate tables are all too large to broadcast."""
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
