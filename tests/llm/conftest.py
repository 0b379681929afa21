import os
from pathlib import Path

import pytest

from tallyhouse.llm.tokens import DEFAULT_MODEL, load_codec
from tallyhouse.llm.viterbi import PieceCodec


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def codec(spark) -> PieceCodec:
    return load_codec(spark)
