import os

import pytest
import sentencepiece


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def piece_library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    )
