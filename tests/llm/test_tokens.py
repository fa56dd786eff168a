"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retrospect.llm.tokens import compile_tokenizer, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    parts = ["the", " ", "  ", "\n", "\t", "'s", "'", "'re", "'ll", "'lx", "'ve'd", "’", "é", "ß", "ไทย", "漢字", "🙂", "12", "²", "٣", " ", "　", "̀",
             "<|endoftext|>", "<|end", "!?", "...", "A", "Tokenization", "xqzj", "\x00", "\x85", "​", "-", "_", "ǅ", " "]
    made = ["".join(rnd.choices(parts, k=rnd.randint(0, 30))) for _ in range(6000)]
    return [*made, "", None, "a" * 5000, " " * 700 + "x", "aé" * 900, "<|endoftext|>" * 3, "x  <|endoftext|>  y", "'s", "'"]


def test_counts_equal_the_library(texts):
    library = Tokenizer.from_file(PATH)
    counts = compile_tokenizer(PATH).counts(pa.array(texts))
    wanted = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    wrong = [(t, a, b) for t, a, b in zip(texts, counts.tolist(), wanted) if a != b]
    assert not wrong, wrong[:5]


def test_operator(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (2, None, 5)], "id long, text string, n_tokens int")
    assert [tuple(r) for r in count_tokens(docs).orderBy("id").collect()] == [(1, "one two", 2), (2, None, 0)]
    assert count_tokens(docs.limit(0)).count() == 0
