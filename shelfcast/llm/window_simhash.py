"""SimHash fingerprints of sliding word windows, with built-in functions only.

Adding up 60 bit counts for each word of each window would be far too slow. Instead, many counters
share one long, and the counts of 2, 4, 8, ... words are summed once into a pyramid of cells. A
window is a few neighbouring cells of one level and moves on by one cell at a time.

In an `ordered` fingerprint the word hashes are rotated by their cell's place in the window. Without
that, short windows agree if they have the same words in any order, or one word in most places.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import index_array

FINGERPRINT_BITS = 60

# The window shapes in ascending size, as (level, cells): that many cells of 2 ** level words.
_MAX_CELLS = 5
SHAPES = [(0, 1), (0, 2)] + [
    (level, cells) for level in range(6) for cells in (3, 4, _MAX_CELLS)
]


def largest_fitting_shape(length: Column) -> Column:
    """The largest shape with a window inside any `length` consecutive words, wherever they lie."""
    fitting = F.filter(
        _shapes_to_array(SHAPES), lambda s: window_words(s) + _stride(s) - 1 <= length
    )
    return F.try_element_at(fitting, F.lit(-1))


def window_words(shape: Column) -> Column:
    """The number of words in a window of this shape."""
    return shape.cells * _stride(shape)


def sliding_fingerprints(
    rows: DataFrame, shapes: Sequence[tuple[int, int]], ordered: bool = False
) -> DataFrame:
    """One row per window of `words` in each of the shapes, with `shape`, `at` and `fingerprint`."""
    every_shape = F.explode(_shapes_to_array(shapes))
    return _explode_windows(
        _with_pyramids(rows, shapes).withColumn("shape", every_shape), shapes, ordered
    )


def sliding_fingerprints_by_shape(
    rows: DataFrame, shapes: Sequence[tuple[int, int]], ordered: bool = False
) -> DataFrame:
    """Like `sliding_fingerprints`, for rows that each have their own `shape` among `shapes`."""
    return _explode_windows(_with_pyramids(rows, shapes), shapes, ordered)


def _shapes_to_array(shapes: Sequence[tuple[int, int]]) -> Column:
    structs = [
        f"named_struct('level', {level}, 'cells', {cells})" for level, cells in shapes
    ]
    return F.expr(f"array({', '.join(structs)})")


def _stride(shape: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), shape.level)


def _counter_bits(shapes: Sequence[tuple[int, int]]) -> int:
    """The bits of a counter that holds a whole cell, and so the number of longs per cell."""
    return max(3, *(level for level, _ in shapes)) + 1


def _strided_bitmask(step: int) -> int:
    """The number that has every `step`-th of its `BITS` bits set."""
    return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, step))


def _with_pyramids(rows: DataFrame, shapes: Sequence[tuple[int, int]]) -> DataFrame:
    """Add `pyramid_0`, `pyramid_1`, ..., each with a list of cells for every level.

    The counters of `pyramid_j` count the hash bits j, j + width, j + 2 * width and so on.
    """
    width = _counter_bits(shapes)
    top = max(level for level, _ in shapes)

    def pair_sums(cells: Column) -> Column:
        seconds = F.sequence(
            F.lit(1), F.greatest(F.size(cells) - 1, F.lit(1)), F.lit(2)
        )
        return F.transform(seconds, lambda ix: F.get(cells, ix - 1) + F.get(cells, ix))

    def add_level(levels: Column, _: Column) -> Column:
        return F.concat(levels, F.transform(F.slice(levels, -1, 1), pair_sums))

    def pyramid(lane: int) -> Column:
        base = F.transform(
            "hashes",
            lambda h: F.shiftright(h, lane).bitwiseAND(_strided_bitmask(width)),
        )
        return F.aggregate(index_array(F.lit(top)), F.array(base), add_level)

    return (
        rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumns({f"pyramid_{lane}": pyramid(lane) for lane in range(width)})
        .drop("hashes")
    )


def _explode_windows(
    rows: DataFrame, shapes: Sequence[tuple[int, int]], ordered: bool
) -> DataFrame:
    shape, first = F.col("shape"), F.col("first_cell")
    count = (
        F.call_function("shiftright", F.size("words"), shape.level) - shape.cells + 1
    )
    return (
        rows.withColumn("first_cell", F.explode(index_array(count)))
        .withColumn("at", first * _stride(shape))
        .withColumn(
            "fingerprint", _majority_bits(first, shape, _counter_bits(shapes), ordered)
        )
    )


def _rotate_bits(bits: Column, by: int) -> Column:
    wrapped = F.shiftleft(bits, by).bitwiseOR(F.shiftright(bits, FINGERPRINT_BITS - by))
    return wrapped.bitwiseAND(2**FINGERPRINT_BITS - 1) if by else bits


def _majority_bits(first: Column, shape: Column, width: int, ordered: bool) -> Column:
    """The bits that are set in over half the word hashes of the window from the cell `first`."""
    # Sums get twice the width by taking every other counter. The bias carries a majority into one
    # known bit of each.
    spaced = _strided_bitmask(2 * width)
    carry = width + 1
    bias = ((1 << carry) - 1 - F.shiftright(window_words(shape), 1)).cast(
        "long"
    ) * spaced
    bits = []
    for lane in range(width):
        level = F.get(f"pyramid_{lane}", shape.level)
        cells = [
            F.coalesce(F.when(shape.cells > ix, F.get(level, first + ix)), F.lit(0))
            for ix in range(_MAX_CELLS)
        ]
        if ordered:
            cells = [_rotate_bits(cell, ix * width) for ix, cell in enumerate(cells)]
        even = reduce(add, [cell.bitwiseAND(spaced * (2**width - 1)) for cell in cells])
        odd = F.shiftright(reduce(add, cells) - even, width)
        for sums, place in ((even, lane), (odd, lane + width)):
            bits.append(
                F.shiftleft(F.shiftright(sums + bias, carry).bitwiseAND(spaced), place)
            )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
