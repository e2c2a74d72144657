"""Encode many texts with a ``tokenizers`` file, looking repeated words up instead.

A byte-pair tokenizer with a word-splitting rule never merges across a single space between
two other characters.  A text can therefore be encoded word by word, and as most words
repeat, each worker keeps the words it has met.  Texts with runs of white space are cut
around the runs, since there the splitting rule looks at the neighbours.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa

#: Words a worker learns before it lets those go that it has not met since the last time.
#: At most twice as many are held, roughly 80 MB.
MOST_WORDS = 200_000

#: White space as tokenizers define it; Python also counts the four separators 1C to 1F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_RUN = re.compile(f"{_OTHER}*{_SPACE}{_SPACE}+{_OTHER}*")

#: Letters that tokenizers neither split nor normalize, other than to lower case, and the
#: punctuation after them, which is a token group of its own.
_PLAIN = re.compile("( ?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\\[-`{-~]*)")

#: Byte-level tokenizers show a byte as its Latin-1 character, or one from U+0100 on if that is not visible.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = {byte: chr(0x100 + i) for i, byte in enumerate(_HIDDEN)}

_encoders: dict[str, TextEncoder] = {}


class BlankEdge(ValueError):
    """A word is empty or begins or ends with white space, so its neighbours matter."""


class KnownWords(dict[str, bytes]):
    """Ids of words that follow a space; a line's first word has a space before its key.

    An unknown word is taken from ``older`` ones or else encoded.
    """

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        self.encode = encode
        self.older = older

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.newline, small, large, sample = self.encode_whole(["\n", " ab", " AB", " \u00e9a"])
        self.ignores_case = small == large
        self.space = _SHOWN[0x20] if self.newline else ""  # some tokenizers drop white space
        self.tokenize = self.tokenizer.model.tokenize
        self.byte_level = self._encode_letters(self.space, "\u00e9a") == sample
        self.known = KnownWords(self._encode_word, {})

    def encode(self, text: str) -> bytes:
        """All ids of one text."""
        if len(self.known) > MOST_WORDS:
            self.known.older = {}
            self.known = KnownWords(self._encode_word, self.known)
        lines = [(" " + line).split(" ")[1:] for line in text.split("\n")]
        for words in lines:
            words[0] = " " + words[0]
        known = self.known.__getitem__
        try:
            return self.newline.join([b"".join(map(known, words)) for words in lines])
        except BlankEdge:
            return self._around_runs(text)

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts straight from the tokenizer."""
        found = []
        for k in range(0, len(texts), 2000):
            batch = self.tokenizer.encode_batch_fast(texts[k : k + 2000], add_special_tokens=False)
            found += [array("I", x.ids).tobytes() for x in batch]
        return found

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word, given as a key of the known ones."""
        plain = _PLAIN.fullmatch(word) if self.byte_level else None
        if plain:
            first, letters, mark = plain.groups()
            if mark:
                return self.known[first + letters] + self.known[" " + mark]
            return self._encode_letters("" if first else self.space, letters)
        bare = word.removeprefix(" ")
        if not bare or bare != bare.strip():
            raise BlankEdge(word)
        return self.encode_whole([bare if word[0] == " " else " " + word])[0]

    def _encode_letters(self, space: str, letters: str) -> bytes:
        """Ids of a plain word, without the steps that would leave it as it is."""
        letters = letters.lower() if self.ignores_case else letters
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_SHOWN)
        return array("I", [x.id for x in self.tokenize(space + letters)]).tobytes()

    def _around_runs(self, text: str) -> bytes:
        """Encode words beside runs of white space together with them, the rest word by word."""
        found, start = [], 0
        for run in _RUN.finditer(text):
            first = run.start()
            if first > start:  # the single white space before belongs to the run's first word
                first -= 1
                found.append(self.encode(text[start:first]))
            found += self.encode_whole([text[first : run.end()]])
            start = run.end()
        rest = text[start:]
        if rest:
            found += self.encode_whole([rest]) if start == 0 else [self.encode(rest)]
        return b"".join(found)


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
