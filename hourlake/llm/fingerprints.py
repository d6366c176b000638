"""Fingerprints that keep a fixed share of a document's shingle hashes.

Every hash below a fixed limit is retained, so a fingerprint grows with its
document, fingerprints of parts merge into that of the whole, and a short
document's containment in a very long one can be told from the two alone.  If
no hash is low enough, the lowest one stands for the document.

Defined results for odd input: a null or blank text has an empty fingerprint,
which is alike only to another empty one; a text of fewer than five words has
one shingle; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in so many is retained: enough that near copies of a few dozen words share some.
SCALE = 4
LOWEST = -(1 << 63)


def shingle_hashes(text: Column, separators: str = r"[\x20\t-\r]+", length: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of so many words of the lower-cased text, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), lambda w: w != "")

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, length)))).otherwise(
            F.expr("cast(array() as array<bigint>)")
        )

    return F.transform(F.array(words), hashed)[0]  # the one-element array lets the words be split once


def fingerprint(text: Column) -> Column:
    """The retained hashes of a text, in ascending order."""
    return F.transform(F.array(shingle_hashes(text)), retained)[0]


def retained(hashes: Column) -> Column:
    low = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < LOWEST + (1 << 64) // SCALE)))
    return F.when((F.size(low) > 0) | (F.size(hashes) == 0), low).otherwise(F.array(F.array_min(hashes)))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two documents taken together."""
    return retained(F.concat(a, b))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first document's shingles that the second has."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / both)


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
