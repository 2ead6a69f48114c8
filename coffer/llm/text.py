"""Words and white space as every text operator of this package understands them.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed
and carriage return; a word is a longest run of anything else. ``bytes.split`` and
``bytes.lower`` follow the same rules on UTF-8, so Python tasks and SQL agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """The text, null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_space(text: str | Column) -> Column:
    """The text with every white-space character deleted."""
    return F.regexp_replace(text_or_empty(text), SPACE_RUN, "")


def word_count(text: str | Column) -> Column:
    """Number of words, 0 for null: the white-space runs of the trimmed text, plus one."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z lower-cased and nothing else changed."""
    return (text or "").encode("utf-8", "replace").lower().split()


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: crc32 of its id written as text, modulo ``folds``. A null id is fold 0."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
