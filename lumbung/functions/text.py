"""Tokenizer expressions.

Four tokenizers are in use, and they differ on case, separators and empty
tokens, so each is spelled out here as a JVM-side column expression:

* ``whitespace_words``: split at runs of Unicode white space (Java ``(?U)\\s``,
  which includes tab and the no-break space); empty pieces dropped.
* ``space_tokens``: split at every single U+0020; empty tokens kept.
* ``ml_tokens``: lower-case, split at every single ASCII white-space character;
  leading and inner empty tokens kept, trailing ones dropped, and an empty
  text is one empty token (the behaviour of Java's ``String.split``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regular expressions.
UNICODE_WHITESPACE_RUN = r"(?U)\s+"
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def trim_whitespace(text: Column) -> Column:
    """``text`` without Unicode white space at both ends."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def whitespace_words(text: Column) -> Column:
    """Non-empty pieces of ``text`` split at runs of Unicode white space."""
    return F.filter(F.split(text, UNICODE_WHITESPACE_RUN, -1), lambda w: w != F.lit(""))


def space_tokens(text: Column) -> Column:
    """Pieces of ``text`` split at every single space, empty pieces included."""
    return F.split(text, " ", -1)


def ml_tokens(text: Column) -> Column:
    """Lower-cased tokens split at single ASCII white-space characters.

    Matches Java's ``String.split`` (and so MLlib's ``Tokenizer``): trailing
    empty tokens are removed, an empty text gives ``[""]`` and a text made
    only of separators gives ``[]``.  Lower-casing is Spark's own, which does
    not depend on the JVM's locale.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, ASCII_WHITESPACE + r"+\z", "")
    return (
        F.when(lowered.isNull(), F.lit(None))
        .when(lowered == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ASCII_WHITESPACE, -1))
    )


def explode_tokens(df: DataFrame, tokens: Column, out: str = "word") -> DataFrame:
    """One row per token of the array expression ``tokens``; other columns are dropped."""
    return df.select(F.explode(tokens).alias(out))
