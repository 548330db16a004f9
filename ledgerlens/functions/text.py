"""String cleaning that matches Python's ``str.strip``/``str.title`` intent on the JVM.

Spark's ``trim`` removes only the space character, so tabs, no-break spaces and
other Unicode white space survive it; ``initcap`` upper-cases only after white
space, so ``o'neil`` becomes ``O'neil``. These helpers use regular expressions
and higher-order array functions instead, and stay inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls tab to carriage return, the file, group,
# record and unit separators, next-line, and every space separator (category Z).
WS_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
# The same set as literal characters, for trimming without a regular expression.
WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85" + "".join(
    chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    ``btrim`` with the explicit character set only scans the two ends of the
    text, unlike a regular expression anchored at both ends.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or NULL when the text is NULL or only white space."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def lower_text(c: Column | str) -> Column:
    """Lower-case with the full, locale-independent Unicode mapping."""
    return F.lower(_col(c))


def title_case_letter_runs(c: Column | str) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower-case the rest.

    ``o'neil`` gives ``O'Neil`` and ``VAN DER berg`` gives ``Van Der Berg``.
    Non-letter runs pass through unchanged.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))
