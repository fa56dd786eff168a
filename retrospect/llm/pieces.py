"""How byte-level byte-pair tokenizers cut texts into pieces, for whole blocks of texts at once.

A piece is a run of letters, of numbers or of other characters, each with a blank before it if there is one, a shortened word
such as 's, or white space.  Tokens never cross pieces.
"""

from __future__ import annotations

import json

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)

_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LETTERS = {chr(b): b for b in _VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


def token_bytes(token: str) -> bytes:
    """The bytes of a token in a vocabulary file, where visible Latin-1 bytes stand for themselves and U+0100 onwards for the others."""
    return bytes(_LETTERS[c] for c in token)


def character_kinds(spec: str) -> np.ndarray:
    """Which characters a tokenizer takes for letters, numbers and white space, asked of its own splitter."""
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
    kinds = np.zeros(0x110000, np.uint8)
    for first in range(0, 0x110000, 256):
        if 0xD800 <= first < 0xE000:
            continue
        block = [chr(c) for c in range(first, first + 256)]
        if len(split("." + "".join(block))) == 1:  # all others
            continue
        # A character stays with the one before it only if both are of one kind.
        starts = {a for _, (a, _) in split("".join(f"a{c}1{c}.{c}" for c in block))}
        for i in range(256):
            alike = [6 * i + 1 not in starts, 6 * i + 3 not in starts, 6 * i + 5 not in starts]
            kinds[first + i] = (LETTER, NUMBER, OTHER)[alike.index(True)] if any(alike) else SPACE
    return kinds


class Splitter:
    def __init__(self, spec: str):
        """``spec`` is the text of the tokenizer's JSON file."""
        parsed = json.loads(spec)
        split, added = parsed.get("pre_tokenizer") or {}, parsed.get("added_tokens") or ()
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        if parsed["model"]["type"] != "BPE" or not plain or parsed.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("not a plain byte-level byte-pair tokenizer")
        self.kinds, self.special = character_kinds(spec), [t["content"].encode() for t in added]

    def _special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Start and end of every special string that lies in one text."""
        text, found = data.tobytes(), []
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(special), "left"):
                    found.append((at, at + len(special)))
                at = text.find(special, at + len(special))
        return np.array(sorted(found), np.int64).reshape(-1, 2)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bytes at which the pieces of the texts in ``data`` start; a special string is one piece."""
        special = self._special(data, offsets)
        cuts = np.union1d(offsets, special.ravel())
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(points) + 1, bool)
        first[np.searchsorted(places, cuts)] = True
        kind = self.kinds[points]
        space, blank = kind == SPACE, points == 0x20
        change = first[:-1].copy()
        change[1:] |= kind[1:] != kind[:-1]
        # Of white space before other text, the last character stands alone or, if a blank, joins that text.
        before_text = np.zeros(len(points), bool)
        before_text[:-1] = space[:-1] & ~space[1:] & ~first[1:-1]
        joined = np.zeros(len(points), bool)
        joined[1:] = before_text[:-1] & blank[:-1]
        starts = (change & ~joined) | before_text
        # 's 't 'm 'd 're 've 'll at the start of a piece are pieces.
        near = np.append(points, [0, 0, 0])
        quotes = np.flatnonzero(starts & (points == 0x27))
        one, two = near[quotes + 1], near[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[np.minimum(quotes + 1, len(points))]
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        long &= ~first[np.minimum(quotes + 1, len(points))] & ~first[np.minimum(quotes + 2, len(points))]
        for which, n in ((short, 2), (long, 3)):
            starts[quotes[which] + 1] = False
            after = quotes[which] + n
            starts[after[after < len(points)]] = True
        found = places[starts]
        if not len(special):
            return found
        within = np.searchsorted(special[:, 0], found, "left") - 1
        return found[(within < 0) | (found >= special[within, 1])]
