"""Token ids of whole texts, with a bounded memo of the words seen so far."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
CHUNK_CHARS = 8_000_000
MEMO_WORDS = 1_200_000
#: Letters, then ASCII punctuation other than an apostrophe, which may join letters to a token.
LETTERS_AND_MARKS = r"^(?P<letters>\pL+)(?P<marks>[!-&(-/:-@\[-^`{-~]*)$"
#: Stands between words that are encoded in one call; words that hold it are encoded alone.
FENCE = "~"
LINE_WORDS = 200
_loaded: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens added.

    Many vocabularies drop white space and never join what it separates.  For
    these the ids of a text are those of its words in turn, and most words
    repeat, so each is encoded once while it stays in the memo.  If the
    vocabulary also ignores case and cuts off punctuation, forms of one word
    share its ids.  Other vocabularies get whole texts.
    """

    def __init__(self, path: str, max_words: int = MEMO_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.memo: dict[str, bytes] = {"": b""}
        probe = "Ab, c'd 12\nx  y "
        self.by_word = self.ids(probe) == [i for w in probe.split() for i in self.ids(w)]
        self.by_stem = self.ids("Talking,") == self.ids("talking") + self.ids(",")

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _parts(self, words: list[str]) -> tuple[list[str], list[str]]:
        """What comes before the closing punctuation of each word, and that punctuation."""
        if not self.by_stem:
            return words, [""] * len(words)
        whole = pa.array(words, pa.large_string())
        found = pc.extract_regex(whole, LETTERS_AND_MARKS)
        # The lower case of a capital sigma depends on its place.
        usable = pc.and_(pc.is_valid(found), pc.invert(pc.match_substring(whole, "Σ")))
        letters = pc.ascii_lower(pc.struct_field(found, "letters"))
        columns = (pc.if_else(usable, letters, whole),
                   pc.if_else(usable, pc.struct_field(found, "marks"), ""))
        stems, marks = (c.to_numpy(zero_copy_only=False).tolist() for c in columns)
        return stems, marks

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word, many words to a call where a fence can part them."""
        fence = self.ids(FENCE)
        if len(fence) != 1:
            lines = words
        else:
            lines = [f" {FENCE} ".join(words[i:i + LINE_WORDS])
                     for i in range(0, len(words), LINE_WORDS)]
        coded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        for line in coded:
            ids = np.array(line.ids, "<u4")
            cuts = np.flatnonzero(ids == fence[0]).tolist() if len(fence) == 1 else []
            raw, start = ids.tobytes(), 0
            for cut in cuts:
                yield raw[ID_BYTES * start:ID_BYTES * cut]
                start = cut + 1
            yield raw[ID_BYTES * start:]

    def _learn(self, words: list[str]) -> None:
        memo, (stems, marks) = self.memo, self._parts(words)
        new = set(chain(stems, marks)).difference(memo)
        fenced = [w for w in new if FENCE in w]
        plain = list(new.difference(fenced))
        memo.update(zip(plain, self._encode_words(plain), strict=True))
        memo.update((w, np.array(self.ids(w), "<u4").tobytes()) for w in fenced)
        memo.update(zip(words, map(add, map(memo.__getitem__, stems),
                                   map(memo.__getitem__, marks))))

    def _encode_chunk(self, texts: list[str]) -> Iterator[bytes]:
        spaced = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.memo]
        if len(self.memo) + len(new) > self.max_words:
            self.memo, new = {"": b""}, words
        if new:
            self._learn(new)
        known = list(map(self.memo.__getitem__, words))
        table = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int32, len(known)) // ID_BYTES
        firsts = np.cumsum(sizes, dtype=np.int32) - sizes
        codes, bounds = coded.indices.to_numpy(), split.offsets.to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            own = codes[start:end]
            counts = sizes[own]
            before = np.cumsum(counts, dtype=np.int32) - counts
            at = np.repeat(firsts[own] - before, counts)
            yield table[at + np.arange(len(at), dtype=np.int32)].tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            yield from (np.array(self.ids(t), "<u4").tobytes() for t in texts)
            return
        chunk, held = [], 0
        for text in texts:
            chunk.append(text)
            held += len(text)
            if held >= CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, held = [], 0
        if chunk:
            yield from self._encode_chunk(chunk)


def encoder(path: str) -> TextEncoder:
    """The encoder of this process for ``path``; its memo outlives single tasks."""
    if path not in _loaded:
        # Each task has a core of its own; threads of the library would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded[path] = TextEncoder(path)
    return _loaded[path]
