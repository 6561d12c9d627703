"""Token ids by the ``tokenizers`` library, encoding each distinct word of a worker only once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np

#: Words that a Python worker remembers (about 200 bytes each) before it starts afresh.
REMEMBERED_WORDS = 1 << 20

#: Words encoded in one call.
CALL_WORDS = 2000


#: Marks that are tokens of their own after a letter.
MARKS = ".,;:!?%&*$#|()[]"


def without_marks(word: str) -> str:
    """The word up to its closing marks, if a letter comes before them; else the whole word.

    The letter must still be one in lower case: some end in an accent of their own there, which
    would join the marks.
    """
    stem = word.rstrip(MARKS)
    return stem if stem and stem[-1].lower()[-1].isalpha() else word


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, taking special tokens' strings in a text as plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: From the character of each byte's number to the one that stands for the byte.
BYTE_LETTERS = {byte: character for character, byte in byte_table().items()}


def _bare(tokenizer):
    """The same model for words in lower case, already written in the letters of its vocabulary."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    bare = Tokenizer(tokenizer.model)
    bare.pre_tokenizer = WhitespaceSplit()
    return bare


def _is_plain(word: str) -> bool:
    """Whether the tokenizer would read the word as it is."""
    return word == word.lower() and is_normalized("NFC", word)


class WordEncoder:
    """Encodes with a tokenizer that drops white space, so a text's ids are its words' ids.

    Ids are kept as little-endian unsigned 16-bit numbers, which the vocabulary must fit.
    """

    #: White space to Python's ``split`` that is text to the tokenizer.
    ODD_SPACE = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.bare = _bare(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        # The tokenizer reads capitals as small letters; for A-Z that is done here for all at once.
        split = [
            [] if self.ODD_SPACE.search(text) else text.encode().lower().decode().split()
            for text in texts
        ]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        new = set().union(*split).difference(known)
        # Many new words are known ones before a mark.
        marked = [(w, stem) for w in new if w[-1] in MARKS and (stem := without_marks(w)) != w]
        unknown = new.difference(w for w, _ in marked)
        unknown.update(part for w, stem in marked for part in (stem, w[len(stem) :]) if part not in known)
        plain = [w for w in unknown if w.isalpha() and (w.isascii() or _is_plain(w))]
        self._learn_plain(plain)
        self._learn(unknown.difference(plain))
        for word, stem in marked:
            known[word] = known[stem] + known[word[len(stem) :]]
        packed = [b"".join(map(known.__getitem__, words)) for words in split]
        for i, text in enumerate(texts):
            if not split[i] and text:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                packed[i] = np.array(ids, "<u2").tobytes()
        return packed

    def _learn_plain(self, words: list[str]) -> None:
        """Remember the ids of words of small letters: each ends with the next token that ends one."""
        for at in range(0, len(words), CALL_WORDS):
            part = words[at : at + CALL_WORDS]
            letters = " ".join(
                w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in part
            )
            ids = np.array(self.bare.encode(letters, add_special_tokens=False).ids, "<u2")
            cuts = (np.flatnonzero(self.ends_word[ids]) * 2 + 2).tolist()
            packed = ids.tobytes()
            for word, a, b in zip(part, [0, *cuts], cuts, strict=False):
                self.known[word] = packed[a:b]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of any words, told apart by their places in the text."""
        forms = iter(words)
        while part := list(islice(forms, CALL_WORDS)):
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            lengths = np.fromiter(map(len, part), np.int64, len(part)) + 1
            begins = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
            cuts = np.searchsorted(begins, np.cumsum(lengths) - lengths).tolist()
            ids = np.array(encoded.ids, "<u2").tobytes()
            for word, a, b in zip(part, cuts, [*cuts[1:], len(begins)], strict=True):
                self.known[word] = ids[2 * a : 2 * b]


class ByteEncoder:
    """Byte-level BPE: a text is cut before each space that a word follows, where no token spans.

    Ids are kept as little-endian unsigned 16-bit numbers, which the vocabulary must fit.
    """

    CUT = re.compile(r"(?= [^\s\x1c-\x1f])")

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        table = byte_table()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in table for c in token):
                self.token_bytes[i] = bytes(table[c] for c in token)
        self.token_lengths = np.array([len(b) for b in self.token_bytes], np.int64)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        new = {piece for pieces in split for piece in pieces if piece not in known}
        stems = {piece: without_marks(piece) for piece in new}
        marks = {piece: piece[len(stem) :] for piece, stem in stems.items()}
        unknown = {p for p in (*stems.values(), *marks.values()) if p not in known}
        self._learn([piece for piece in unknown if piece[:1] == " "])
        for piece in unknown:
            if piece[:1] != " ":
                self.known[piece] = self._whole(piece)
        self.known |= {piece: self.known[stems[piece]] + self.known[marks[piece]] for piece in new}
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def split(self, text: str) -> list[str]:
        """The text in pieces that no token spans."""
        return self.CUT.split(text)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        # A piece that starts with more than one space would join the end of the one before.
        for piece in [p for p in pieces if p[1:2].isspace() or len(p) < 2]:
            self.known[piece] = self._whole(piece)
        plain = iter([p for p in pieces if p not in self.known])
        while part := list(islice(plain, CALL_WORDS)):
            text = "".join(part)
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2")
            sizes = np.fromiter((len(p.encode()) for p in part), np.int64, len(part))
            begins = np.cumsum(self.token_lengths[ids]) - self.token_lengths[ids]
            cuts = np.searchsorted(begins, np.cumsum(sizes) - sizes).tolist()
            packed = ids.tobytes()
            for piece, a, b in zip(part, cuts, [*cuts[1:], len(ids)], strict=True):
                self.known[piece] = packed[2 * a : 2 * b]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; any run of ids may end inside a character."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last, in characters of ``text``.

        Tokens that share a character's bytes all cover that character.
        """
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.token_lengths[ids])
        begins = ends - self.token_lengths[ids]
        return character[begins], character[ends - 1] + 1


@lru_cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@lru_cache
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)
