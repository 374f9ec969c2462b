"""Units of texts encode as the whole texts do, and each is encoded only once."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendscope.llm import textscan
from spendscope.llm.textscan import texts_of
from spendscope.llm.units import WordUnits

# Made up for the test: contractions, bars, names of special tokens, combining marks and white space of all kinds.
ODD = ["don't", "'s", "'", "''re", "I'LL", "x'tx", "|", "||", "<|endoftext|>", "<|", "|>", "<|startoftext|>", " ", "  ", "\n", "\t", "a", "B", "é", "é", "̸",
       "=", "<", "7", "42", "½", "...", "-", "Σ", "ΑΣ", "İ", "数据", " ", "　", "\x1c", "🙂", "word", "_", "́"]


@pytest.fixture(scope="module")
def file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def encoded(units, texts):
    ids, n = units.encode(texts_of(pa.array(texts)))
    return [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])]


def test_ids_equal_the_library_whatever_is_remembered(file):
    rng = random.Random(3)
    tokenizer, units = Tokenizer.from_buffer(file), WordUnits(file)
    units.remembered = 50
    for _ in range(60):
        texts = ["".join(rng.choices(ODD, k=rng.randrange(12))) for _ in range(50)]
        assert encoded(units, texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_is_encoded_once_whatever_follows_it(file):
    units = WordUnits(file)
    encoded(units, ["some words, and more"])
    known = len(units.known)
    encoded(units, ["more words\nand some, more  and,words"])
    assert len(units.known) == known


def test_words_met_again_are_not_forgotten(file):
    units = WordUnits(file)
    units.remembered = 3
    for text in ("often seldom never", "often", "often again"):
        encoded(units, [text])
    encoded(units, ["rare"])
    assert len(units.known) == 2


def test_hashing_a_batch_leaves_little_in_memory():
    textscan._powers.cache_clear()
    texts = texts_of(pa.array(["some words " * 100_000]))
    tracemalloc.start()
    textscan.words_of(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    textscan._powers.cache_clear()
    assert held < 12e6
