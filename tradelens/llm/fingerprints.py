"""Fingerprints of texts that don't depend on the order of their parts.

Each sentence of each paragraph is hashed to a wide vector of ones and minus
ones, and a text's fingerprint is the sum of its vectors, modulo 2^14 in
every place. So a fingerprint is brought up to date by adding or taking away
what was inserted or deleted, without reading the text again. Equal multisets
of sentences have equal fingerprints, and the difference between two
fingerprints grows with the number of sentences that only one text has.

A fingerprint is an array of 32 longs with four places of 16 bits each. All
functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Seeds of the hashes that give the 128 signs of a sentence.
SEEDS = (1, 2)
#: One in each of the four places of a long, the highest value in each, and the lowest value that means minus.
ONES, HIGHEST, MINUS = 0x0001000100010001, 0x3FFF3FFF3FFF3FFF, 0x2000
#: Where a sentence ends: at a line break, or at white space after a full stop, question or exclamation mark.
SENTENCE_END = r"(?<=[.!?])\s+|\s*[\n\r]\s*"


def places(value: int) -> Column:
    return F.lit(value).cast("long")


def sentences(text: Column) -> Column:
    """The sentences of all paragraphs; blank ones don't count, nor does white space at their ends."""
    return F.filter(F.split(F.trim(F.coalesce(text, F.lit(""))), SENTENCE_END), lambda part: part.rlike(r"\S"))


def sentence_hashes(text: Column) -> Column:
    """One long per seed for each sentence."""
    return F.transform(sentences(text), lambda part: F.array(*(F.xxhash64(F.lit(seed), part) for seed in SEEDS)))


def summed(hashes: Column) -> Column:
    """The fingerprint of the sentences with these hashes: per place, how many bits are 1 less those that are 0."""
    number = F.size(hashes).cast("long")
    less = F.pmod(-number, F.lit(1 << 14)) * places(ONES)

    def ones(seed: int, bit: int) -> Column:
        return F.aggregate(hashes, places(0), lambda total, hashed: (
            total + F.shiftrightunsigned(hashed[seed], bit).bitwiseAND(places(ONES))).bitwiseAND(places(HIGHEST)))

    return F.array(*(((ones(seed, bit) * 2).bitwiseAND(places(HIGHEST)) + less).bitwiseAND(places(HIGHEST))
                     for seed in range(len(SEEDS)) for bit in range(16)))


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the column ``text`` as ``name``, which replaces a column of that name.

    Null, empty and blank texts have the fingerprint of no sentences: zeros.
    """
    hashed = f"{name} hashes"
    return documents.withColumn(hashed, sentence_hashes(F.col(text))).withColumn(name, summed(F.col(hashed))).drop(hashed)


def inserted(fingerprint: Column, other: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.zip_with(fingerprint, other, lambda a, b: (a + b).bitwiseAND(places(HIGHEST)))


def deleted(fingerprint: Column, other: Column) -> Column:
    """The fingerprint of what is left when ``other``'s text goes."""
    borrowed = places(HIGHEST + ONES)
    return F.zip_with(fingerprint, other, lambda a, b: (a.bitwiseOR(borrowed) - b).bitwiseAND(places(HIGHEST)))


def signed_places(fingerprint: Column) -> Column:
    """All places as numbers from -8192 to 8191."""
    def place(packed: Column, k: int) -> Column:
        value = F.shiftrightunsigned(packed, 16 * k).bitwiseAND(places(0x3FFF))
        return value - value.bitwiseAND(places(MINUS)) * 2

    return F.flatten(F.transform(fingerprint, lambda packed: F.array(*(place(packed, k) for k in range(4)))))


def likeness(fingerprint: Column, other: Column) -> Column:
    """About what share of the sentences of two texts is common to both, from 0 to 1.

    Estimated from the fingerprints alone, with a standard error of 0.09 or
    less. It is 1 for equal fingerprints.
    """
    def total(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(signed_places(a), signed_places(b), lambda x, y: x * y), places(0), lambda s, x: s + x)

    both = total(fingerprint, fingerprint) + total(other, other)
    share = F.greatest(2 * total(fingerprint, other) / F.when(both > 0, both), F.lit(0.0))
    return F.when(fingerprint == other, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits, 16 for each long."""
    return F.array_join(F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), "")
