"""Document fingerprints that follow edit distance: Order MinHash, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An element is one bigint: 40 bits of hash, by which elements are ordered, and a word position.
POSITION_BITS = 24
POSITIONS = (1 << POSITION_BITS) - 1
LAST_POSITION = (1 << (POSITION_BITS - 1)) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _same_hash(a: Column, b: Column) -> Column:
    return F.shiftrightunsigned(a.bitwiseXOR(b), POSITION_BITS) == 0


def _element(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITIONS)).bitwiseOR(position.cast("bigint"))


def _numbered(repeats: Column) -> Column:
    """Rehashes the second and later occurrences of shingles with their number.

    ``repeats`` is sorted by shingle and position. The start of each shingle's stretch is
    carried forward in steps of doubling length.
    """

    def starts(items: Column) -> Column:
        first = F.transform(items, lambda x, i: F.when(
            (i > 0) & _same_hash(x, F.get(items, i - 1)), F.lit(0)).otherwise(i))
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(items))).cast("int"))
        return F.reduce(steps, first, lambda known, step: F.transform(known, lambda x, i: F.greatest(
            x, F.coalesce(F.get(known, i - F.call_function("shiftleft", F.lit(1), step)), F.lit(0)))))

    return _once(repeats, lambda items: _once(starts(items), lambda begin: F.transform(
        items, lambda x, i: _element(
            F.xxhash64(F.shiftrightunsigned(x, POSITION_BITS), i - F.get(begin, i)),
            x.bitwiseAND(F.lit(POSITIONS))))))


def signature(text: Column, size: int = 64, shingle_words: int = 3, tuple_length: int = 2, orders: int = 4) -> Column:
    """A text's Order MinHash signature: an array of ``size`` bigints below 65,536.

    Elements are word shingles with their occurrence number. Each entry of the signature
    takes the ``tuple_length`` smallest elements in an order of its own, puts them back in
    text order and hashes them together; so moved passages change it, not only changed
    ones. Entries take turns among ``orders`` independently hashed orders; those that share
    one start at marks of their own on it, as on a ring. More orders make the likeness of
    short texts steadier and take longer. ``size`` and ``orders`` must be powers of two, and
    ``orders`` smaller than ``size``.

    Words end at white space. A text with fewer words than a shingle is one element; null,
    empty and blank texts have no element and share one signature. Past 8 million words
    the text order of elements is no longer told apart.
    """
    count = size // orders
    bits = count.bit_length() - 1
    marks = F.array(*(F.lit((i - count // 2) << (64 - bits)).cast("bigint") for i in range(count)))

    def elements(words: Column) -> Column:
        shingles = F.when(F.size(words) == 0, 0).otherwise(F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
        return F.transform(F.slice(words, 1, shingles), lambda word, i: _element(
            F.xxhash64(word, *(F.get(words, i + k) for k in range(1, shingle_words))),
            F.least(i + 1, F.lit(LAST_POSITION))))

    def told_apart(items: Column) -> Column:
        """Sorted elements, the later ones of repeated shingles rehashed."""
        repeated = F.filter(items, lambda x, i: (i > 0) & _same_hash(x, F.get(items, i - 1)))
        return _once(repeated, lambda again: F.when(F.size(again) == 0, items).otherwise(
            F.concat(F.array_except(items, again), _numbered(again))))

    def ring(items: Column, order: Column) -> Column:
        """Elements in one of the orders, with its marks."""
        return F.sort_array(F.concat(marks, F.transform(items, lambda x: _element(
            F.xxhash64(F.shiftrightunsigned(x, POSITION_BITS), order), x.bitwiseAND(F.lit(POSITIONS))))))

    def entries(items: Column) -> Column:
        behind = F.array_compact(F.transform(items, lambda x, i: F.when(
            x.bitwiseAND(F.lit(POSITIONS)) == 0, i)))
        ordered = F.filter(items, lambda x: x.bitwiseAND(F.lit(POSITIONS)) != 0)
        around = _once(ordered, lambda o: F.concat(o, F.slice(o, 1, tuple_length)))
        in_text_order = lambda x: F.shiftleft(x, 64 - POSITION_BITS).bitwiseOR(F.shiftrightunsigned(x, POSITION_BITS))
        hashes = F.lit((1 << (64 - POSITION_BITS)) - 1)
        total = F.size(items) - count
        return _once(around, lambda o: F.transform(behind, lambda place, mark: F.xxhash64(F.transform(
            F.sort_array(F.transform(
                F.slice(o, F.when(place - mark >= total, 1).otherwise(place - mark + 1), F.least(total, F.lit(tuple_length))),
                in_text_order)),
            lambda x: x.bitwiseAND(hashes))).bitwiseAND(F.lit(0xFFFF))))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    distinct = _once(_once(words, lambda w: F.sort_array(elements(w))), told_apart)
    return _once(distinct, lambda items: F.flatten(F.transform(
        F.array(*map(F.lit, range(orders))), lambda order: _once(ring(items, order), entries))))


def as_text(entries: Column) -> Column:
    """A signature as a string, four hexadecimal digits an entry."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of entries in which two signatures agree, from 0 to 1."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.size(a)
