import pytest
from tokenizers import Tokenizer

from skyledger.llm.tokens import vocabulary_file


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes full texts directly with ``tokenizers``."""

    def encode(vocabulary_name: str, texts: list[str | None]) -> list[list[int]]:
        tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary_name))
        tokenizer.encode_special_tokens = True
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    return encode
