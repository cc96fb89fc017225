"""Display labels for dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_ascii_words(text: Column) -> Column:
    """Upper-case each ASCII letter that is not preceded by an ASCII letter or digit.

    Nothing is lower-cased, and any other character (space, hyphen, accented
    letter) starts a new word: 'çãolê' becomes 'çãOlê'. Spark's ``initcap``
    lower-cases the rest of each word and only splits on spaces, so the rule is
    written with array functions over the characters instead.
    """
    chars = F.split(text, "")
    titled = F.transform(
        chars,
        lambda c, i: F.when(
            c.rlike("^[a-z]$") & ((i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike("^[A-Za-z0-9]$"), F.lit(False))),
            F.upper(c),
        ).otherwise(c),
    )
    return F.when(text.isNull(), None).otherwise(F.array_join(titled, ""))


def category_label(category: Column) -> Column:
    """'unknown' for NULL, underscores to spaces, then ASCII word starts upper-cased."""
    return title_ascii_words(F.regexp_replace(F.coalesce(category, F.lit("unknown")), "_", " "))
