"""Literal token counting as native column expressions.

A token's count in a text is the number of non-overlapping, case-sensitive occurrences
found scanning left to right. ``replace`` removes exactly those occurrences, so the
count is the drop in size divided by the token's size. Sizes are taken in UTF-8 bytes:
``octet_length`` is constant time where ``length`` walks the string to count
characters, and because UTF-8 is self-synchronizing a byte match of a whole token
always starts and ends on character boundaries, so the count is the same. Both
functions run inside whole-stage codegen; no Python runs per row. Only ``plain_form`` and ``composed``,
meant for distinct texts, need Python, since Spark has no Unicode normal forms.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The coins a ledger note can name, in the order balances list them.
COINS: tuple[str, ...] = ("gold", "silver", "euro")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_token(token: str) -> None:
    if not isinstance(token, str) or token == "":
        raise ValueError("a token must be a non-empty string")


def substring_count(text: Column | str, token: str) -> Column:
    """Occurrences of ``token`` in ``text`` as INT; null text gives null.

    Matching is by code point (``Gold`` and ``göld`` do not match ``gold``);
    ``marigold`` holds one ``gold`` and ``goldgold`` two.
    """
    _check_token(token)
    c = _as_column(text)
    size = len(token.encode("utf-8"))
    removed = F.octet_length(c) - F.octet_length(F.replace(c, F.lit(token), F.lit("")))
    if size == 1:
        return removed.cast("int")
    return (removed / F.lit(size)).cast("int")


def token_columns(text: Column | str, tokens: Sequence[str], names: Iterable[str] | None = None) -> list[Column]:
    """One BIGINT count column per token, each counted on the original text; null text counts 0."""
    tokens = list(tokens)
    for t in tokens:
        _check_token(t)
    names = list(names) if names is not None else tokens
    if len(names) != len(tokens):
        raise ValueError("names and tokens differ in length")
    return [
        F.coalesce(substring_count(text, t).cast("bigint"), F.lit(0).cast("bigint")).alias(n)
        for t, n in zip(tokens, names)
    ]


def coin_columns(text: Column | str = "content") -> list[Column]:
    """The ``gold``, ``silver`` and ``euro`` count columns of a ledger note."""
    return token_columns(text, COINS)


def _plain(word: str) -> str:
    if word.isascii():
        return word.lower()
    return "".join(c for c in unicodedata.normalize("NFKD", word) if unicodedata.category(c)[0] != "M").lower()


def plain_form(text: Column | str) -> Column:
    """Text without accents, letter widths and case: compatibility decomposition, no combining marks, lower case."""

    def run(words: pa.Array) -> pa.Array:
        return pa.array([None if w is None else _plain(w) for w in words.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(_as_column(text))


def composed(text: Column | str) -> Column:
    """Struct of ``plain``, the text in composed form without outer spaces, and ``place``, that in lower case."""

    def run(texts: pa.Array) -> pa.Array:
        plain = [None if t is None else unicodedata.normalize("NFC", t).strip(" ") for t in texts.to_pylist()]
        lowered = [None if t is None else t.lower() for t in plain]
        return pa.StructArray.from_arrays([pa.array(plain, pa.string()), pa.array(lowered, pa.string())], ["plain", "place"])

    return F.arrow_udf(run, "plain string, place string")(_as_column(text))
