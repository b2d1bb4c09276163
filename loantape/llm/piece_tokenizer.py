"""Token ids of whole texts from a tokenizers file, with repeated pieces encoded once.

The tokenizers used here never merge across the start of a run of white space, so a text's
ids are the ids of its space-separated pieces in order.  Pieces repeat far more than texts
do: Arrow finds the distinct ones of many texts at once, and each worker remembers their ids,
up to a bounded amount of memory.  A text that contains an added token, such as an end mark,
is encoded whole: the token may span or join pieces.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import unicodedata
from array import array
from collections.abc import Iterable
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_SPACES = "\t-\r \x85\xa0  -     　"
# A space inside or at the end of a longer run of white space: such texts are encoded whole.
_SPACE_RUN = re.compile(f"[{_SPACES}] (?:[{_SPACES}]|\\Z)")
# How byte-level vocabularies without a pattern of their own cut a text.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

REMEMBERED_PIECES = 1_500_000
REMEMBERED_LENGTH = 40  # longer pieces seldom repeat
CUT_TOGETHER = 4_000_000  # characters of the texts whose pieces are looked up at once


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte: itself if printable, else the next above 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable)) | {b: 256 + n for n, b in enumerate(others)}


class PieceTokenizer(dict):
    """Maps a normalized piece to its ids (little-endian unsigned 32-bit) when it follows a space."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self._lower = settings["normalizer"] is not None
        # The library looks for these in the text before it is cut or lower-cased.
        self._added = [token["content"] for token in settings["added_tokens"]]
        patterns = [p["pattern"]["Regex"] for p in settings["pre_tokenizer"].get("pretokenizers", []) if "pattern" in p]
        self._cut = regex.compile(patterns[0] if patterns else _BYTE_LEVEL_PATTERN).findall
        self._characters = _byte_characters()
        self._part_ids = functools.lru_cache(maxsize=100_000)(self._merge)
        # Letters after a space are one part, with or without that space.
        self._before_letters = self._cut(" a")[0][:-1]
        # Some vocabularies have no ids for white space: it only separates parts.
        self._drops_space = not self._cut(" \n")

    def _merge(self, part: str) -> bytes:
        spelled = part if part.isascii() and part.isalpha() else part.encode().decode("latin-1").translate(self._characters)
        return array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()

    def _normalized(self, text: str) -> str:
        # One character at a time, a capital sigma never becomes a final one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() if self._lower else text

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        if word != piece and word[-1:].isalpha():
            # Marks after a letter are a part of their own; the word before them is often known.
            found = self[word] + self._part_ids(piece[len(word) :])
        elif piece.isalpha():
            found = self._merge(self._before_letters + piece)
        else:
            found = b"".join(map(self._part_ids, self._cut(" " + piece)))
        if len(piece) <= REMEMBERED_LENGTH and len(self) < REMEMBERED_PIECES:
            self[piece] = found
        return found

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        heads, tails = [], []  # what the library encodes, and what is cut into pieces after it
        for text in texts:
            head, tail = text, None
            if not any(token in text for token in self._added):
                if self._drops_space:
                    head, tail = "", self._normalized(text).replace("\n", " ")
                elif " " in text and not _SPACE_RUN.search(text):
                    head, tail = text.split(" ", 1)
                    tail = self._normalized(tail)
            heads.append(array("I", self._tokenizer.encode(head, add_special_tokens=False).ids).tobytes() if head else b"")
            tails.append(tail)
        sizes = accumulate(len(tail or "") for tail in tails)
        groups = groupby(zip(sizes, tails), lambda pair: pair[0] // CUT_TOGETHER)
        found = chain.from_iterable(self._piece_ids([tail for _, tail in group]) for _, group in groups)
        return [head + tail for head, tail in zip(heads, found)]

    def _piece_ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text's pieces; none for None.  Every distinct piece is looked up once."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        pieces = split.flatten().dictionary_encode()
        found = [self[piece] for piece in pieces.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = pieces.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Where each piece's ids begin among the found ones, less where they go.
        shifts = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shifts, lengths) + np.arange(ends[-1])].tobytes()
        last = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())
        bounds = [0, *(4 * ends[last]).tolist()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer for this file."""
    return PieceTokenizer(path)
