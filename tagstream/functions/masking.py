"""Tokenizing and word masking as Column expressions.

Tokens are the maximal runs of ASCII letters, digits and ``_``; every other
character, accented letters included, separates them.  A token matches a list
entry when its ASCII lower-case form equals the entry verbatim, so only entries
made of ``[a-z0-9_]`` can ever match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[A-Za-z0-9_]+"
# Word and non-word runs; joined again they give the text back unchanged.
RUN_PATTERN = r"[A-Za-z0-9_]+|[^A-Za-z0-9_]+"
USABLE_WORD_PATTERN = r"^[a-z0-9_]+\z"
MASK = "****"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """The tokens of ``text`` in order; empty or null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def is_usable_word(word: Column | str) -> Column:
    """True for list entries that can equal the lower-case form of some token."""
    return _col(word).rlike(USABLE_WORD_PATTERN)


def is_listed(token: str, words: Sequence[str]) -> str:
    """SQL: whether the lower-case form of ``token``, an SQL expression, is one of ``words``.

    Spark keeps the words as a hash set, so a long list costs no more per token than
    a short one.  They are given as SQL text because that is read in one piece.
    """
    usable = [f"'{word}'" for word in words if re.fullmatch("[a-z0-9_]+", word)]
    return f"lower({token}) in ({', '.join(usable)})" if usable else "false"


def listed_tokens(text: str, words: Sequence[str]) -> Column:
    """The tokens of column ``text`` whose lower-case form is one of ``words``, in order."""
    return F.expr(f"filter(regexp_extract_all(coalesce(`{text}`, ''), '{TOKEN_PATTERN}', 0), token -> {is_listed('token', words)})")


def mask_last(text: str, words: Sequence[str]) -> Column:
    """Mask the way the language-filter job does.

    Take the last listed token in text order and replace every case-sensitive
    occurrence of its exact spelling anywhere in the original text, also
    inside longer words: with ``darn`` listed, ``darn darning`` gives
    ``**** ****ing`` and ``darn it, heck`` (both listed) gives ``darn it, ****``.
    Text without a listed token, empty text and null pass through.
    """
    last = F.try_element_at(listed_tokens(text, words), F.lit(-1))
    return F.coalesce(F.replace(text, last, F.lit(MASK)), text)


def mask_all(text: str, words: Sequence[str]) -> Column:
    """Replace every listed whole token by ``****``, keeping everything else.

    ``Darn darn`` gives ``**** ****``, ``darn darning`` gives ``**** darning``,
    ``édarn`` gives ``é****`` and ``darn_it`` is unchanged.
    """
    masked = f"if({is_listed('run', words)}, '{MASK}', run)"
    return F.expr(f"array_join(transform(regexp_extract_all(`{text}`, '{RUN_PATTERN}', 0), run -> {masked}), '')")
