"""Fixtures for the public tokenizer and the codec built from it."""

import random

import pytest
from tokenizers import Tokenizer

from ardoise.llm.bpe import build_codec, resolve_tokenizer_path
from ardoise.llm.corpus import BPE_TOKENIZER
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_TOKENIZER))


@pytest.fixture(scope="session")
def codec(spark):
    """Build a codec whose lexicon covers the more frequent half of the synthetic words."""
    docs = documents(spark, [generate_text(random.Random(0), 3000), "don't one été"])
    return build_codec(docs, resolve_tokenizer_path(BPE_TOKENIZER), lexicon_words=800)
