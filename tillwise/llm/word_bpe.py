"""BPE token ids of whole texts, and texts from token ids, by tree concatenation.

An encoder has to see where a word ends, so a long text can't simply be cut and
its parts encoded apart: ids near a cut come out wrong.  Here a long text is
halved until its parts are short.  All parts of a batch are encoded together,
in parallel threads of the tokenizer, and joined in pairs.  At each join a
window of text around the cut is encoded anew.  It grows until its ids agree
with those of both sides; the ids between the places of agreement are taken from
the window.  One agreed id on each side is enough, since a sequence of tokens is
the encoding of its text whenever every two neighbours are.

Within a part, ASCII white space always ends a word, and each distinct stretch
between white space is encoded once by every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path
from unicodedata import combining, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slices

STRETCH = re.compile(r"[^ \t\n\r\x0b\x0c]+")
#: Characters encoded anew on each side of a cut at first; longer than any special token.
WINDOW = 64
#: Characters that a task remembers the ids of before it starts afresh.
REMEMBERED = 8_000_000


def boundary(text: str, at: int) -> int:
    """The first place from ``at`` on where Unicode normalisation treats both sides apart."""
    joins = lambda a, b: combining(b) or normalize("NFC", a + b) != normalize("NFC", a) + normalize("NFC", b)
    while 0 < at < len(text) and not text[at].isascii() and joins(text[at - 1], text[at]):
        at += 1
    return at


def agreed(near: np.ndarray, window: np.ndarray, side: np.ndarray) -> int | None:
    """How many ids of ``window`` a side's own ids can replace, from the window's outer end; None if they disagree.

    ``near`` is the side's part of the window encoded alone.  It begins where the
    window does and ends at the cut, as ``side`` does.  All read towards the cut.
    """
    same = lambda a, b: int(np.argmin(np.append(a[:len(b)] == b[:len(a)], False)))
    shared = same(near, window)
    return shared if shared + same(near[::-1], side[::-1]) > len(near) else None


class TreeEncoder:
    """Encodes texts as ``tokenizer`` does, in parts of at most ``part`` characters."""

    def __init__(self, tokenizer, part: int = 4096):
        self.tokenizer, self.part = tokenizer, part
        self.known: dict[str, bytes] = {}
        self.size = 0

    def parts(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, encoded as a whole."""
        stretches = [STRETCH.findall(text) for text in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = list(set().union(*stretches).difference(self.known))
        for stretch, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.known[stretch] = np.array(found.ids, "<u4").tobytes()
            self.size += len(stretch)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, s)), "<u4") for s in stretches]

    def join(self, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of ``text[start:end]`` from those on both sides of ``cut``."""
        width = WINDOW
        while True:
            a, b = boundary(text, max(start, cut - width)), boundary(text, min(end, cut + width))
            before, after, window = self.parts([text[a:cut], text[cut:b], text[a:b]])
            keep_left = 0 if a == start else agreed(before, window, left)
            keep_right = 0 if b == end else agreed(after[::-1], window[::-1], right[::-1])
            if keep_left is not None and keep_right is not None:
                return np.concatenate([left[:len(left) - len(before) + keep_left], window[keep_left:len(window) - keep_right],
                                       right[len(after) - keep_right:]])
            width *= 2

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        def halves(text: str, start: int, end: int) -> Iterator[str]:
            middle = boundary(text, (start + end) // 2)
            if end - start <= self.part or middle == end:
                yield text[start:end]
            else:
                yield from halves(text, start, middle)
                yield from halves(text, middle, end)

        def joined(text: str, start: int, end: int) -> np.ndarray:
            middle = boundary(text, (start + end) // 2)
            if end - start <= self.part or middle == end:
                return next(encoded)
            return self.join(text, start, middle, end, joined(text, start, middle), joined(text, middle, end))

        encoded = iter(self.parts([part for text in texts for part in halves(text, 0, len(text))]))
        return [joined(text, 0, len(text)) for text in texts]


@cache
def _tokenizer(definition: bytes):
    """The tokenizer of a definition file, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _encoder(definition: bytes) -> TreeEncoder:
    return TreeEncoder(_tokenizer(definition))


@cache
def _tokens(definition: bytes) -> np.ndarray:
    tokenizer = _tokenizer(definition)
    return np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)


def decode(definition: bytes, ids: list[np.ndarray]) -> list[str]:
    """The text of each sequence of ids, special tokens included.

    A tokenizer without a decoder sets a space between tokens, which needs no
    call into the library for each text.
    """
    if _tokenizer(definition).decoder is None:
        return [" ".join(_tokens(definition)[i]) for i in ids]
    return _tokenizer(definition).decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                     decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, as the tokenizer gives them without adding special tokens.

    With ``decoded``, a column of that name holds the text that the ids decode
    to, for checking what the tokenizer keeps without another pass over the ids.
    The tokenizer's file is read here and shipped with the job.  It must treat
    ASCII white space as the end of a word that leaves nothing in the ids.

    * A null or empty text, or one of white space only, has no ids.
    * A special token that a text spells out counts as that token.
    * Each row is encoded by itself, also if it repeats an id; ids may be null.
    * Other columns of ``docs`` are not read.
    """
    definition = Path(tokenizer_path).read_bytes()
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _encoder(definition).encode(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, found)], dtype="int32")
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).astype("int32")))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if decoded:
                columns["decoded"] = pa.array(decode(definition, found), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(encode, schema + (", decoded string" if decoded else ""))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``; null or no ids give an empty text."""
    definition = Path(tokenizer_path).read_bytes()
    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = batch.column("ids")
            ids, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(decode(definition, np.split(ids, ends)), pa.string())],
                                             ["doc_id", "ids", "text"])

    return rows.mapInArrow(read, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
