"""Keyed surrogates for personal data: same kind, same format, one for one."""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypulse.llm.common import id_and_text, map_texts, read_table, saved, text_slices

SECRET_CONF = "spark.dailypulse.surrogateSecret"

TITLES = r"\b(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|г-н|г-жа)\b"
KEY_PREFIXES = r"\b(?:AKIA|ASIA)"
CAPITAL = r"[^\W\d_a-zà-ÿа-я]"
NAME_WORD = rf"{CAPITAL}(?:[^\W\d_]+|(?=['’]))(?:['’-]{CAPITAL}[^\W\d_]+)*"
#: Entities: mail addresses, access keys, named secrets, IP addresses, payment cards, phone numbers
#: and names after a title.
ENTITIES = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    rf"|(?P<access>{KEY_PREFIXES}[A-Z0-9]{{16}}\b)"
    r"|(?P<label>\b(?:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*[\"']?)(?P<secret>[\w+/-]{8,})"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<phone>(?<![\w.])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]?\d{4}"
    r"|\+\d(?:[ .-]?\(?\d\)?){6,14})(?!\w))"
    rf"|(?P<title>(?:{TITLES}\.? )+)"
    rf"(?P<name>{NAME_WORD}(?: {NAME_WORD})?)"
)
#: Words that may mention a name found elsewhere.
MENTION = re.compile(rf"(?<![^\W_]){NAME_WORD}")
KINDS = ("email", "access", "secret", "ip", "card", "phone", "name")
#: A text without any of these has no entity, which is quick to tell.
HINT = re.compile(rf"[@\d=:]|{TITLES}|{KEY_PREFIXES}")

#: Characters are replaced inside their class, so case, script and the look of a word remain.
CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "АЕИОУЭЮЯ",
    "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)
CLASS_OF = {letter: letters for letters in CLASSES for letter in letters}
#: Blocks of other scripts and of accented letters, whose letters are replaced inside block and case.
BLOCKS = ((0xC0, 0x250), (0x370, 0x400), (0x400, 0x530), (0x5D0, 0x5EB), (0x620, 0x64B), (0x3041, 0x30FB))
BLOCKS += ((0x4E00, 0xA000), (0xAC00, 0xD7A4))
HEX = "0123456789abcdef"
#: The keyed permutation mixes numbers of at most so many bits whole.
PIECE_BITS = 1000


@lru_cache(1 << 12)
def class_of(letter: str) -> str | None:
    """The characters that may stand for this one; none for what isn't a letter or a digit."""
    if letter in CLASS_OF:
        return CLASS_OF[letter]
    for start, stop in BLOCKS:
        if start <= ord(letter) < stop and letter.isalpha():
            block = map(chr, range(start, stop))
            return "".join(c for c in block if c.isalpha() and c.isupper() == letter.isupper())
    return None


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1, or its inverse: a Feistel network, repeated while outside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (2 * half + 7) // 8 + 1
    while True:
        left, right = value >> half, value & mask
        if back:
            left, right = right, left
        for turn in reversed(range(6)) if back else range(6):
            digest = hashlib.blake2b(
                right.to_bytes(width, "little") + bytes([turn]), key=key, person=size.bit_length().to_bytes(2, "little")
            ).digest()
            left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
        value = right << half | left if back else left << half | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes) -> int:
    """The next value on a keyed cycle through 0 .. size - 1: one for one, and never the same."""
    return permuted((permuted(value, size, key) + 1) % size, size, key, back=True)


def rewritten(text: str, classes: list[str | None], key: bytes) -> str:
    """Replace the characters that have a class, all together, by others of their classes.

    What has more than 2 ** ``PIECE_BITS`` forms is replaced piece by piece.
    """
    begins, size = [0], 1
    for at, letters in enumerate(classes):
        if letters:
            size *= len(letters)
            if size >> PIECE_BITS:
                begins.append(at)
                size = len(letters)
    ends = [*begins[1:], len(text)]
    return "".join(_piece(text[a:b], classes[a:b], key) for a, b in zip(begins, ends, strict=True))


def _piece(text: str, classes: list[str | None], key: bytes) -> str:
    value, size = 0, 1
    for letter, letters in zip(text, classes, strict=True):
        if letters:
            value = value * len(letters) + letters.index(letter)
            size *= len(letters)
    if size == 1:
        return text
    value = moved(value, size, key)
    out = []
    for letter, letters in zip(reversed(text), reversed(classes), strict=True):
        if letters:
            value, at = divmod(value, len(letters))
            letter = letters[at]
        out.append(letter)
    return "".join(reversed(out))


def _until(value: str, turn: Callable[[str], str], fits: Callable[[str], bool]) -> str:
    """Repeat a permutation until the result fits; one for one if the value itself fits."""
    out = turn(value)
    while not fits(out):
        out = turn(out)
    return out


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str, keep: int, key: bytes) -> str:
    """Replace all digits but the first ``keep``."""
    return rewritten(text, [CLASSES[0] if i >= keep else None for i in range(len(text))], key)


def canonical(kind: str, value: str) -> str:
    """One form for all spellings of an entity."""
    if kind in ("card", "phone"):
        return "".join(str(int(c)) for c in value if c.isdecimal())
    if kind == "ip":
        return ".".join(str(int(part)) for part in value.split("."))
    return value.lower() if kind == "email" else value


def _last_class(word: str) -> str | None:
    """None for a last letter that may carry the gender, as in most names of alphabets with vowels."""
    return None if len(word) > 1 and word[-1] in CLASS_OF else class_of(word[-1])


def surrogate(kind: str, value: str, secret: bytes) -> str:
    """The replacement of an entity, the same wherever and however it is written.

    Different entities of a kind get different surrogates. Numbers keep their grouping, cards
    their first digit and the validity of their check digit, phone numbers all before the last ten
    digits. Names keep their script, case, vowels' places and last letters, which carry the gender.
    Each word of a name is replaced by itself, so a family name is the same with a first name or not.
    """
    key = hashlib.blake2b(secret + kind.encode()).digest()
    plain = canonical(kind, value)
    if kind in ("card", "phone"):
        if kind == "card":
            valid = luhn(plain)
            new = _until(plain, lambda v: _digits(v, 1, key), lambda v: luhn(v) == valid)
        else:
            new = _digits(plain, max(len(plain) - 10, 0), key)
        digits = iter(new)
        # Digits of other scripts stay in their script.
        return "".join(chr(ord(c) - int(c) + int(next(digits))) if c.isdecimal() else c for c in value)
    if kind == "ip":
        number = int.from_bytes(bytes(int(part) for part in plain.split(".")), "big")
        return ".".join(map(str, moved(number, 1 << 32, key).to_bytes(4, "big")))
    if kind == "name":
        return " ".join(
            rewritten(word, [*map(class_of, word[:-1]), _last_class(word)], key) for word in plain.split(" ")
        )
    classes = [CLASS_OF.get(c) for c in plain]
    if kind == "secret" and set(plain) <= set(HEX):
        classes = [HEX] * len(plain)
    elif kind == "access":
        classes[:4] = [None] * 4
    elif kind == "email":
        end = plain.rindex(".")
        classes[end:] = [None] * (len(plain) - end)
    return rewritten(plain, classes, key)


def replace_entities(text: str, secret: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, entity, surrogate) of each replaced place.

    Words of a name that stands after a title are replaced wherever the text has them, each as a
    place of its own.
    """
    if not HINT.search(text):
        return text, []
    found: list[tuple[str, str, str]] = []

    def put(kind: str, value: str) -> str:
        new = surrogate(kind, value, secret)
        found.append((kind, canonical(kind, value), canonical(kind, new)))
        return new

    matches = list(ENTITIES.finditer(text))
    names = {word for match in matches for word in (match["name"] or "").split()}

    def mention(match: re.Match) -> str:
        return put("name", match[0]) if match[0] in names else match[0]

    def between(start: int, stop: int) -> str:
        return MENTION.sub(mention, text[start:stop]) if names else text[start:stop]

    out, at = [], 0
    for match in matches:
        kind = next(k for k in KINDS if match[k])
        out += [between(at, match.start()), match["label"] or match["title"] or "", put(kind, match[kind])]
        at = match.end()
    return "".join([*out, between(at, len(text))]), found


def collisions(docs: DataFrame, secret: bytes) -> DataFrame:
    """Surrogates that stand for more than one entity of ``docs`` (doc_id, text)."""

    def entities(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {e for t in batch.column("text").to_pylist() for e in replace_entities(t, secret)[1]}
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string()) for c in columns], ["kind", "entity", "surrogate"]
        )

    return (
        map_texts(docs, entities, "kind string, entity string, surrogate string")
        .groupBy("kind", "surrogate")
        .agg(F.min("entity").alias("low"), F.max("entity").alias("high"))
        .where("low <> high")
    )


def distinct_key(docs: DataFrame, secret: str) -> bytes:
    """The first key derived from ``secret`` under which no two entities of ``docs`` collide."""
    turn = 0
    while not saved(collisions(docs, key := f"{secret}/{turn}".encode())).isEmpty():
        turn += 1
    return key


def with_surrogates(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with all columns, personal data in ``text`` replaced; null texts stay null."""
    key = distinct_key(id_and_text(docs), secret)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            column = part.column("text")
            texts = [t if t is None else replace_entities(t, key)[0] for t in column.to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, column.type))

    return docs.mapInArrow(run, docs.schema)


def replace_private_data(
    docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, the ``text`` with surrogates and the number of places replaced, for every row.

    Null texts become empty. An entity has the same surrogate in all documents under one secret,
    and no two entities share one; this is checked over all documents, and should it ever fail,
    the next key derived from the secret is taken. Whoever has the secret can link surrogates to
    entities, so keep it.
    """
    texts = id_and_text(docs, id_col, text_col)
    key = distinct_key(texts, secret)

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [replace_entities(text, key) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([text for text, _ in done], pa.string()),
                pa.array([len(found) for _, found in done], pa.int64()),
            ],
            ["doc_id", "text", "n_replaced"],
        )

    return map_texts(texts, replace, "doc_id long, text string, n_replaced long")


def surrogate_secret(spark: SparkSession) -> str:
    """The session's ``spark.dailypulse.surrogateSecret``.

    Without the setting a cluster's session gets a random secret of its own, set there, so its jobs
    agree on surrogates that nobody else can undo. Local trials use a fixed one and can be repeated.
    """
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret and spark.sparkContext.master.startswith("local"):
        return "trial"
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_CONF, secret)
    return secret


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with personal data replaced."""
    return replace_private_data(read_table(spark, data_dir, "documents"), surrogate_secret(spark))
