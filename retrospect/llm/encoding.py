"""Byte-pair encoding that encodes passages shared by many documents once, and the decoding of ids.

Texts are cut into chunks where a rolling hash of the last bytes says so; equal passages are therefore cut alike,
wherever they stand.  Each different chunk is encoded once in a task.  What a chunk's end and the next one's start would give together is found by
encoding again, from the last piece that the cut cannot have changed, over as much text as it takes until a piece starts where
one starts in the later chunk too.  From there on both encodings agree, as a tokenizer looks only ahead.

No text leaves its task: sending a corpus through a shuffle costs more than encoding a passage once in each task.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retrospect.llm.frames import add_columns
from retrospect.llm.pieces import Splitter, token_bytes
from retrospect.llm.text import blocks, span_hashes_of_bytes

#: Bytes that the rolling hash covers, mean bytes from cut to cut, and the least.
HASHED, MEAN_CHUNK, LEAST_CHUNK = 24, 1024, 256
#: Bytes of chunks and number of pieces to remember in a task.
REMEMBERED, MOST_PIECES = 16 << 20, 600_000
#: Bytes of texts to encode at a time.
BLOCK = 1 << 20
#: Characters after a piece that can decide where it ends: an apostrophe with two letters, or what follows white space.
LOOKED_AHEAD = 4


class Encoded:
    """Ids of a text, with the byte and the id at which each piece of it starts."""

    __slots__ = ("ids", "starts", "at")

    def __init__(self, ids: np.ndarray, starts: np.ndarray, at: np.ndarray):
        self.ids, self.starts, self.at = ids, starts, at


class Encoder:
    """A byte-level byte-pair tokenizer, given as the text of its JSON file."""

    def __init__(self, spec: str):
        self.splitter = Splitter(spec)
        parsed = json.loads(spec) | {"truncation": None, "padding": None}
        self.spec = json.dumps(parsed)
        added = {t["id"]: t["content"].encode() for t in parsed.get("added_tokens") or ()}
        vocabulary = {i: token_bytes(t) for t, i in parsed["model"]["vocab"].items() if i not in added} | added
        tokens = [vocabulary.get(i, b"") for i in range(max(vocabulary, default=-1) + 1)]
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.margin = 4 * LOOKED_AHEAD + max(map(len, self.splitter.special), default=0)
        self.known: dict[bytes, Encoded] = {}
        self.pieces: dict[int, bytes] = {}  # 32-bit ids
        self.size, self.library = 0, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"library": None, "known": {}, "pieces": {}, "size": 0}

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if self.library is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.spec)
        return [array("i", e.ids).tobytes() for e in self.library.encode_batch(pieces, add_special_tokens=False)]

    def _learn(self, texts: Iterable[bytes]) -> None:
        """Encode texts that are not known yet, each different piece of them once."""
        texts = [t for t in dict.fromkeys(texts) if t not in self.known]
        if not texts:
            return
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        starts = self.splitter.starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes_of_bytes(data, starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.pieces]
        whole, begin, end = data.tobytes(), starts[first[new]].tolist(), ends[first[new]].tolist()
        self.pieces.update(zip([hashes[i] for i in new], self._encode_pieces([whole[a:b].decode() for a, b in zip(begin, end)])))
        pieces = [self.pieces[h] for h in hashes]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[which]
        at = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(pieces), np.int32)[np.repeat(begins[which] - at[:-1], counts) + np.arange(at[-1])]
        bounds = np.searchsorted(starts, offsets)
        for text, offset, a, b in zip(texts, offsets.tolist(), bounds.tolist(), bounds[1:].tolist()):
            self.known[text] = Encoded(ids[at[a] : at[b]].copy(), (starts[a:b] - offset).astype(np.int32), (at[a:b] - at[a]).astype(np.int32))
        self.size += len(data)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Where the chunks of each text start, counted from its first byte, and where the last one ends."""
        ends = np.arange(HASHED, len(data))
        if len(ends):
            hashes = span_hashes_of_bytes(data, ends - HASHED, ends)
            ends = ends[(hashes % np.uint64(MEAN_CHUNK) == 0) & ((data[ends] & 0xC0) != 0x80)]
        bounds = np.searchsorted(ends, offsets)
        texts = []
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            cuts, found = [start], ends[bounds[row] : bounds[row + 1]]
            at = np.searchsorted(found, start + LEAST_CHUNK)
            while at < len(found):
                cuts.append(int(found[at]))
                at = np.searchsorted(found, cuts[-1] + LEAST_CHUNK)
            texts.append([c - start for c in [*cuts, end]])
        return texts

    def _resume(self, chunk: Encoded, size: int) -> tuple[int, int]:
        """Byte and id of the last piece of a chunk that its end cannot have changed."""
        last = np.searchsorted(chunk.starts, size - self.margin, "right") - 1
        return (int(chunk.starts[last]), int(chunk.at[last])) if last > 0 else (0, 0)

    def _window(self, data: bytes, start: int, stop: int) -> bytes:
        """The bytes from ``start`` to ``stop``, or a little more to end with a character."""
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        return data[start:stop]

    def _joined(self, data: bytes, cuts: list[int], chunks: list[Encoded]) -> np.ndarray:
        """The ids of the text that the chunks make up."""
        out, i, byte, token = [], 0, 0, 0
        while i + 1 < len(chunks):
            # Up to the last piece that the cut cannot have changed, the chunk's own ids hold.
            sure, at = self._resume(chunks[i], cuts[i + 1] - cuts[i])
            if sure > byte:
                out.append(chunks[i].ids[token:at])
                byte, token = sure, at
            start, reach = cuts[i] + byte, 2 * self.margin
            while True:
                window = self._window(data, start, cuts[i + 1] + reach)
                self._learn([window])
                again, stop = self.known[window], start + len(window)
                if stop == len(data):
                    return np.concatenate([*out, again.ids])
                met = self._agreement(start + again.starts[start + again.starts <= stop - self.margin], i + 1, cuts, chunks)
                if met:
                    break
                reach *= 4
            i, place, token = met
            byte = place - cuts[i]
            out.append(again.ids[: again.at[np.searchsorted(again.starts, place - start)]])
        return np.concatenate([*out, chunks[i].ids[token:]])

    @staticmethod
    def _agreement(places: np.ndarray, first: int, cuts: list[int], chunks: list[Encoded]) -> tuple[int, int, int] | None:
        """The first of ``places`` where a piece of a chunk from ``first`` on starts: the chunk, the place and the chunk's id there."""
        for k in range(first, len(chunks)):
            inside = places[(places >= cuts[k]) & (places < cuts[k + 1])] - cuts[k]
            at = np.searchsorted(chunks[k].starts, inside)
            same = np.flatnonzero(chunks[k].starts[np.minimum(at, len(chunks[k].starts) - 1)] == inside)
            if len(same):
                return k, int(inside[same[0]] + cuts[k]), int(chunks[k].at[at[same[0]]])
            if cuts[k + 1] > places.max(initial=0):
                return None
        return None

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null is empty."""
        rows = []
        for _, _, block, offsets in blocks(texts, BLOCK):
            if self.size > REMEMBERED:
                self.known, self.size = {}, 0
            if len(self.pieces) > MOST_PIECES:
                self.pieces = {}
            texts = [block[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            cuts = self._cuts(block, offsets)
            keys = [[t[a:b] for a, b in zip(c, c[1:]) if b > a] for t, c in zip(texts, cuts)]
            self._learn(k for row in keys for k in row)
            chunks = [[self.known[k] for k in row] for row in keys]
            # Most joins need no more than this, so that they are encoded together.
            self._learn(
                self._window(t, a + self._resume(chunk, b - a)[0], b + 2 * self.margin)
                for t, c, row in zip(texts, cuts, chunks) for a, b, chunk in zip(c, c[1:-1], row))
            rows += [self._joined(t, c, row) if row else np.zeros(0, np.int32) for t, c, row in zip(texts, cuts, chunks)]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD, and numbers that are no ids nothing."""
        texts, firsts = [], np.cumsum(self.lengths) - self.lengths
        for row in range(len(ids)):
            numbers = ids[row].values
            numbers = np.zeros(0, np.int64) if numbers is None else numbers.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = numbers[(numbers >= 0) & (numbers < len(self.lengths))]
            sizes = self.lengths[numbers]
            steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            texts.append(self.data[np.repeat(firsts[numbers], sizes) + steps].tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


def read_encoder(path: str | None = None) -> Encoder:
    """The tokenizer in a JSON file on this machine; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return Encoder(f.read())


def encode_texts(
    docs: DataFrame, encoder: Encoder, text_col: str = "text", ids_col: str = "ids", keep: list[str] | None = None, decoded_col: str | None = None
) -> DataFrame:
    """Appends ``ids_col`` (array of ints, replacing a column of that name) to the columns ``keep``, by default all.

    The ids are those that the tokenizer gives for each whole text without any added ones; strings of special tokens in a text become these tokens.
    Null and empty texts have no ids.  Repeated rows each get their ids.  ``decoded_col``, if given, is what the ids decode to, for
    checks in the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    added = {ids_col: T.ArrayType(T.IntegerType())} | ({decoded_col: T.StringType()} if decoded_col else {})

    def work(texts: pa.Array) -> list[pa.Array]:
        ids = shared.value.encode(texts)
        return [ids, shared.value.decode(ids)] if decoded_col else [ids]

    return add_columns(docs, [text_col], added, work, keep)


def decode_ids(rows: DataFrame, encoder: Encoder, ids_col: str = "ids", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Appends ``text_col`` (replacing a column of that name): the text that the ids stand for, special tokens included.

    Null and empty lists give an empty text; nulls and numbers that are no ids in a list are passed over.
    """
    shared = rows.sparkSession.sparkContext.broadcast(encoder)
    return add_columns(rows, [ids_col], {text_col: T.StringType()}, lambda ids: [shared.value.decode(ids)], keep)
