"""Free-text normalisation with JVM-side string functions.

Accent folding maps every precomposed Latin letter to its base letter and
drops combining marks. The mapping is derived from Unicode canonical
decomposition (NFD) of the Latin blocks at import time rather than written
out by hand, and then applied with ``translate``, which stays inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for code in range(lo, hi + 1):
            ch = chr(code)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Remove accents: precomposed letters to their base, combining marks dropped."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}+", "")


def squeeze_spaces(c: Column | str) -> Column:
    """Trim white space (including CR/LF and tabs) and make inner runs one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def normalise_text(c: Column | str) -> Column:
    """Trimmed, single-spaced, lower-cased and accent-free text."""
    return fold_accents(F.lower(squeeze_spaces(c)))


def split_words(c: Column | str) -> Column:
    """Array of words of a text: lower-cased, accent-free, split on anything not a letter or digit.

    Empty pieces may remain at the edges; callers drop them after ``explode``.
    """
    return F.split(fold_accents(F.lower(_col(c))), r"[^\p{L}\p{N}]+")
