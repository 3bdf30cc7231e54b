"""Text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(text: Column | str) -> Column:
    """Pieces made by cutting text at every single space (U+0020).

    Equal to the number of spaces plus one: empty text gives 1, adjacent, leading
    and trailing spaces each add a piece, and tabs or newlines do not cut.  NULL
    text gives NULL.  Counting spaces avoids building an array per row.
    """
    c = F.col(text) if isinstance(text, str) else text
    spaces = F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    return F.when(c.isNotNull(), (spaces + 1).cast("int"))
