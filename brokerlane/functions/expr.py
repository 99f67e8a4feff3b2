"""Small column expressions with the NULL and rounding rules the tables need.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: ColumnOrName, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would not keep it)."""
    x = col(c)
    out = x
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    return out.cast("double")


def round_even(c: ColumnOrName, places: int) -> Column:
    """Round half to even at ``places`` decimals, as NumPy does; clears negative zero."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r4(c: ColumnOrName) -> Column:
    return round_even(c, 4)


def sigmoid(c: ColumnOrName) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(c)))


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Division that gives NULL for a zero or NULL denominator (ANSI mode would raise)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def unit_hash(seed: int, purpose: str, *cols: ColumnOrName) -> Column:
    """A repeatable uniform number in [0, 1) from a seed, a purpose tag and key columns.

    It depends only on the values, never on partitioning or row order, so a
    sampled or split result is the same on any cluster layout.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def md5_bucket(c: ColumnOrName, modulus: int = 100) -> Column:
    """The full 128-bit MD5 of the UTF-8 text, as an unsigned integer, modulo ``modulus``.

    ``conv`` cannot hold 128 bits, so the digest is read as four 32-bit words
    w0..w3 and reduced with the residues of 2^96, 2^64 and 2^32.
    """
    digest = F.md5(col(c).cast("string"))
    words = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    weights = [pow(2, 96, modulus), pow(2, 64, modulus), pow(2, 32, modulus), 1]
    total = sum((w * F.lit(k) for w, k in zip(words, weights)), F.lit(0).cast("long"))
    return F.pmod(total, F.lit(modulus)).cast("int")


def flag(c: ColumnOrName) -> Column:
    """A boolean or 0/1 column as integer 0/1; NULL stays NULL."""
    return col(c).cast("int")
