import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls `tokenizers` on the full text with the default vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
