"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode White_Space code points: tab, line feed, vertical tab, form feed,
#: carriage return, space, next line, no-break space, ogham space mark, the
#: en quad .. hair space range U+2000-U+200A, line separator, paragraph
#: separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind; NULL stays NULL.

    Spark's trim() only removes ASCII spaces; btrim over the full white-space set
    is a plain character-set trim (no regular expression per row).
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))
