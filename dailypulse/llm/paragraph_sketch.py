"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

All of it is Spark expressions. A sketch is a row of cells, each the XOR of the digests hashed to it.
Half of a digest is a checksum of the other half. Subtracting two sketches leaves the digests that
only one text has; a cell with one digest shows by its checksum, and taking the digest out of its
other cells uncovers more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph is a line, and longer lines are cut after so many words.
PARAGRAPH_WORDS = 12
#: Each digest is in one cell of each of three rows.
ROWS = 3
ROW_CELLS = 8
#: Digests expected in a block of cells, and peeling steps; a block seldom needs half of them.
BLOCK_LOAD = 8
PEELING_STEPS = 8
#: Blocks that replace one that can't be read.
RETRY_BLOCKS = 4


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; null and blank texts have none."""
    words = rf"(?:[^\s]+[ \t]*){{1,{PARAGRAPH_WORDS}}}"
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(words), F.lit(0))
    return F.array_distinct(
        F.transform(found, lambda p: _checked(F.shiftrightunsigned(F.xxhash64(F.rtrim(p)), 32)))
    )


def _checked(half: Column) -> Column:
    """A 32-bit number with its checksum behind it."""
    check = F.xxhash64(half).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(half, 32).bitwiseOR(check)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sketch(digests: Column) -> Column:
    """The digests of each cell, XORed."""
    places = F.array(
        *[
            F.struct(
                F.lit((ROW_CELLS - 1) << (40 + 4 * row)).alias("mask"),
                F.lit(cell << (40 + 4 * row)).cast("long").alias("cell"),
            )
            for row in range(ROWS)
            for cell in range(ROW_CELLS)
        ]
    )

    def members(place: Column) -> Column:
        return F.filter(digests, lambda d: d.bitwiseAND(place["mask"]) == place["cell"])

    return F.transform(places, lambda place: _xor(members(place)))


def fingerprint(digests: Column) -> Column:
    """The sketch of one block as text: the number of digests and every cell in hexadecimal."""
    cells = F.transform(_sketch(digests), lambda c: F.hex(c))
    return F.concat_ws(".", F.size(digests).cast("string"), F.array_join(cells, "."))


def _read_cells(printed: Column) -> Column:
    """The cells of a printed fingerprint."""
    return F.transform(
        F.slice(F.split(printed, r"\."), 2, ROWS * ROW_CELLS),
        lambda c: F.conv(c, 16, -10).cast("long"),
    )


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def _peel(cells: Column) -> Column:
    """How many digests a subtracted sketch holds, or null if they can't all be recovered."""
    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))

    def single(state: Column) -> Column:
        return F.array_distinct(
            F.filter(
                state["cells"],
                lambda c: (c != 0) & (_checked(F.shiftrightunsigned(c, 32)) == c),
            )
        )

    def step(state: Column, _: Column) -> Column:
        # The one-element array names the recovered digests, so they are found once.
        return _with(
            single(state),
            lambda found: F.when(F.size(found) == 0, state).otherwise(
                F.struct(
                    _subtract(state["cells"], _sketch(found)).alias("cells"),
                    (state["found"] + F.size(found)).alias("found"),
                )
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELING_STEPS)),
        start,
        step,
        lambda state: F.when(~F.exists(state["cells"], lambda c: c != 0), state["found"]),
    )


def _difference(a: Column, b: Column, blocks: Column, bit: int = 0) -> Column:
    """The number of digests in one list only, from sketches of so many blocks.

    A block that can't be read is made anew from ``RETRY_BLOCKS`` blocks, and what even these
    can't tell is found by comparing the few digests left.
    """

    def read(block: Column) -> Column:
        def member(d: Column) -> Column:
            return F.pmod(F.call_function("shiftright", d, F.lit(bit)), blocks) == block

        def differing(pair: Column) -> Column:
            x, y = pair[0], pair[1]
            # The sketch of both lists together is the one less the other, as cells are XORed.
            found = _peel(_sketch(F.concat(x, y)))
            if bit:
                other = F.size(F.array_except(x, y)) + F.size(F.array_except(y, x))
            else:
                other = _difference(x, y, F.lit(RETRY_BLOCKS).cast("long"), bit=20)
            return F.coalesce(found, other)

        return _with(F.array(F.filter(a, member), F.filter(b, member)), differing)

    counts = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), read)
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def _grouped_difference(a: Column, b: Column, blocks: Column) -> Column:
    """``_difference`` for long lists, which are first cut into as many groups as each has blocks.

    Blocks are picked from their group alone, so the work doesn't grow with the square of a text.
    """
    groups = F.ceil(F.sqrt(blocks)).cast("long")

    def read(group: Column) -> Column:
        def member(d: Column) -> Column:
            return F.pmod(F.call_function("shiftright", d, F.lit(10)), groups) == group

        def differing(pair: Column) -> Column:
            held = F.ceil((F.size(pair[0]) + F.size(pair[1])) / BLOCK_LOAD).cast("long")
            return _with(held, lambda n: F.when(n > 0, _difference(pair[0], pair[1], n)).otherwise(0))

        return _with(F.array(F.filter(a, member), F.filter(b, member)), differing)

    counts = F.transform(F.sequence(F.lit(0).cast("long"), groups - 1), read)
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def likeness(a: Column, b: Column, printed_a: Column, printed_b: Column) -> Column:
    """Shared paragraphs over all paragraphs of two texts, 1 for equal and 0 for unlike texts.

    ``a`` and ``b`` are the texts' digests, ``printed_a`` and ``printed_b`` their fingerprints.
    These are subtracted first. If more paragraphs differ than they can tell, larger sketches with
    room for all paragraphs are made and subtracted. Two texts without paragraphs are alike.
    """
    total = F.size(a) + F.size(b)
    blocks = F.ceil(total / BLOCK_LOAD).cast("long")
    small = F.when(
        F.abs(F.size(a) - F.size(b)) <= ROWS * ROW_CELLS,
        _peel(_subtract(_read_cells(printed_a), _read_cells(printed_b))),
    )
    differing = F.coalesce(small, _with(blocks, lambda n: _grouped_difference(a, b, n)))
    return F.when(printed_a == printed_b, F.lit(1.0)).otherwise(
        _with(differing, lambda d: (total - d) / (total + d))
    )
