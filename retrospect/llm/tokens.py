"""Token counts from a compiled finite-state transducer.

A byte-level byte-pair tokenizer first cuts a text into short pieces, then
merges bytes inside each.  The merges are compiled into a deterministic transducer
over bytes whose transitions carry the number of tokens they add (less those
that a longer token takes back).  After any prefix, the last token is the one
token ending there that does not merge with what is before it; a state holds
what later bytes can still need of that: the unfinished tokens, each with the token
before it and the count so far.  States and transitions are made when a text first needs them.

Every piece starts in the same state, so a piece maps every earlier state to
one number, and these maps compose by addition: a running sum over all pieces of a block
gives every text its count.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retrospect.llm.frames import add_columns
from retrospect.llm.pieces import Splitter, token_bytes
from retrospect.llm.text import blocks, span_hashes_of_bytes

MOST_STATES, MOST_PIECES = 250_000, 500_000


class Transducer:
    """Token counts of pieces under a byte-pair vocabulary.  Memory is bounded: full tables are emptied and grow anew."""

    def __init__(self, merges: list[tuple[bytes, bytes]], tokens: list[bytes], splitter: Splitter):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens, self.splitter = tokens, splitter
        self.tree: list[dict[int, int]] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tree": None, "ends": None, "steps": None, "states": None, "numbers": None, "apart": None, "known": None}

    def _reset(self) -> None:
        if self.tree is None:
            self.tree, self.ends = [{}], [None]
            for token in self.tokens:
                at = 0
                for b in token:
                    if b not in self.tree[at]:
                        self.tree[at][b] = len(self.tree)
                        self.tree.append({})
                        self.ends.append(None)
                    at = self.tree[at][b]
                self.ends[at] = token
            self._forget()
        start = ((0, None, 0),)
        self.states, self.numbers, self.steps, self.apart = [start], {start: 0}, {}, {}

    def _forget(self) -> None:
        """Remember no pieces but the special strings, which are one token each."""
        self.known = {}
        for special in self.splitter.special:
            text = np.frombuffer(special, np.uint8)
            self.known[int(span_hashes_of_bytes(text, np.array([0]), np.array([len(text)]))[0])] = 1

    def _merged(self, piece: bytes) -> list[bytes]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            i = int(np.argmin(ranks)) if len(ranks) > 50 else ranks.index(min(ranks))
            if ranks[i] == len(self.rank):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: bytes | None, right: bytes) -> bool:
        if left is None:
            return True
        if (left, right) not in self.apart:
            self.apart[left, right] = self._merged(left + right) == [left, right]
        return self.apart[left, right]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state and the tokens it adds."""
        going, added, last = [], 0, b""
        for node, before, count in self.states[state]:
            node = self.tree[node].get(byte, -1)
            if node < 0:
                continue
            token = self.ends[node]
            if not last and token is not None and self._stay_apart(before, token):
                added, last = count + 1, token
            if self.tree[node]:
                going.append((node, before, count))
        key = (*((n, b, c - added) for n, b, c in going), (0, last, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.steps[state << 8 | byte] = number, added
        return number, added

    def count(self, piece: bytes) -> int:
        if self.tree is None or len(self.states) > MOST_STATES:
            self._reset()
        state = total = 0
        for byte in piece:
            state, added = self.steps.get(state << 8 | byte) or self._step(state, byte)
            total += added
        return total

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        if self.tree is None:
            self._reset()
        out = []
        for _, _, data, offsets in blocks(texts):
            if not len(data):
                out.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            starts = self.splitter.starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            ids, first, which = np.unique(span_hashes_of_bytes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > MOST_PIECES:
                self._forget()
            numbers = [self.known.get(h) for h in ids.tolist()]
            for i, n in enumerate(numbers):
                if n is None:
                    numbers[i] = self.known[int(ids[i])] = self.count(data[starts[first[i]] : ends[first[i]]].tobytes())
            tokens = np.array(numbers, np.int64)[which]
            running = np.concatenate([[0], np.cumsum(tokens)])
            out.append(np.diff(running[np.searchsorted(starts, offsets)]))
        return np.concatenate([np.zeros(0, np.int64), *out])


def compile_tokenizer(path: str) -> Transducer:
    """Read a byte-level byte-pair tokenizer file (JSON)."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    splitter, model = Splitter(text), json.loads(text)["model"]
    special = {s.decode() for s in splitter.special}
    merges = [tuple(map(token_bytes, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    return Transducer(merges, [token_bytes(t) for t in model["vocab"] if t not in special], splitter)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Appends ``n_tokens`` (long, replacing a column of that name): tokens of each whole text without any added ones.

    ``tokenizer`` is the path of a byte-level byte-pair tokenizer file on the machine that starts the job; by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR.  Null and empty texts have 0 tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return add_columns(docs, [text_col], {"n_tokens": T.LongType()}, lambda texts: [pa.array(shared.value.counts(texts))], keep)
