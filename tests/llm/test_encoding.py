from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from retrospect.llm import encoding
from retrospect.llm.pieces import Splitter

# Invented fragments that tokenizers treat specially or that stand at the edge of a rule.
FRAGMENTS = [
    "<|endoftext|>", "<|endo", "ftext|>", "'", "re", "'ll", " ", "  ", "\n", "\t ", "　", "a", " the", "123", "é", "中文", "Ᲊ", "😀", "!!", "x" * 300, " " * 90,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return encoding.read_encoder()


def ids_of(library, texts):
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_cuts_anywhere_change_nothing(encoder, library, monkeypatch):
    monkeypatch.setattr(encoding, "HASHED", 4)
    monkeypatch.setattr(encoding, "MEAN_CHUNK", 16)
    monkeypatch.setattr(encoding, "LEAST_CHUNK", 8)
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.choice([1, 4, 30, 150]))) for _ in range(1500)]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == ids_of(library, texts)
    assert encoder.decode(ids).to_pylist() == texts


def test_a_shared_passage_is_encoded_once(library):
    encoder = encoding.read_encoder()
    rng = random.Random(3)
    passage = " ".join(str(rng.random()) for _ in range(4000))
    encoder.encode(pa.array([passage]))
    before = encoder.size
    texts = [f"{start} {passage}" for start in "abcdefgh"]
    assert encoder.encode(pa.array(texts)).to_pylist() == ids_of(library, texts)
    assert encoder.size - before < len(passage) / 2


def test_every_character_is_cut_as_the_library_cuts_it(encoder, library):
    kinds: Splitter = encoder.splitter
    texts = [f"{chr(c)}'s {chr(c)}1" for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and (kinds.kinds[c] or c % 97 == 0 or c < 0x3000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == ids_of(library, texts)


def test_odd_rows_keep_their_columns(spark, encoder, library):
    long = "one word and another 'll " * 100_000
    rows = [(1, None, "x", "y"), (2, "", "x", "y"), (3, "same", None, "y"), (3, "same", None, "y"), (None, long, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, starts string")
    encoded = encoding.encode_texts(docs, encoder)
    found = encoding.decode_ids(encoded, encoder, text_col="decoded").collect()
    want = dict(zip([r[1] for r in rows], ids_of(library, [r[1] for r in rows])))
    assert sorted((r[:4] for r in found), key=str) == sorted(rows, key=str)
    assert all(r.ids == want[r.text] and r.decoded == (r.text or "") for r in found)
    assert encoding.encode_texts(docs.limit(0), encoder).count() == 0


def test_ids_that_stand_for_no_text(spark, encoder):
    rows = spark.createDataFrame([([64, None, -1, 10**6, 50256],), ([],), (None,)], "ids array<int>")
    assert [r.text for r in encoding.decode_ids(rows, encoder).collect()] == ["a<|endoftext|>", "", ""]
