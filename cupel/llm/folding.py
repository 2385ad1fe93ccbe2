"""Normalize obfuscated spellings used to evade word lists: homoglyphs, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata
from functools import partial

from cupel.llm.words import NOT_ALPHANUMERIC

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij")),
    **dict(zip("авекмнорстухѕіјԁ", "abekmhopctyxsijd")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
}
# Leetspeak substitutions. "1" is ambiguous, so the alternate table maps it to "l" instead of "i".
_LEET_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_ALT_LEET_TABLE = _LEET_TABLE | str.maketrans("1", "l")

_HOMOGLYPH = re.compile(f"[{''.join(_HOMOGLYPHS)}]")
_NON_ASCII_SYMBOL = re.compile(r"[^\x00-\x7f\w]")
_LEET_RUN = re.compile(r"[0-9@$!]+")
_SYMBOLS_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


def fold(text: str) -> str:
    """Return the normalized words of ``text``, joined by single spaces.

    Folds case, homoglyphs and compatibility forms such as full-width letters, and removes invisible characters.
    Digits adjacent to a letter and symbols inside a word are decoded as leetspeak. Accents and numbers are preserved.
    """
    return folded_variants(text)[0]


def folded_variants(text: str) -> list[str]:
    """Return the folded text with "1" decoded as "i", plus the "l" variant if it differs. Both have equal length."""
    if not text.isascii():
        text = _HOMOGLYPH.sub(
            lambda match: _HOMOGLYPHS[match[0]], unicodedata.normalize("NFKC", text)
        )
        text = _NON_ASCII_SYMBOL.sub(_normalize_symbol, text)
    tables = (_LEET_TABLE, _ALT_LEET_TABLE) if "1" in text else (_LEET_TABLE,)
    variants = dict.fromkeys(
        _LEET_RUN.sub(partial(_decode_leet, table), text.lower()) for table in tables
    )
    return [
        b" ".join(variant.encode().translate(_SYMBOLS_TO_SPACES).split()).decode()
        for variant in variants
    ]


def _normalize_symbol(match: re.Match[str]) -> str:
    category = unicodedata.category(match[0])
    return match[0] if category.startswith("M") else "" if category == "Cf" else " "


def _decode_leet(substitutes: dict[int, int], match: re.Match[str]) -> str:
    run, text = match[0], match.string
    after_letter = match.start() > 0 and text[match.start() - 1].isalpha()
    before_letter = text[match.end() : match.end() + 1].isalpha()
    if not (after_letter or before_letter):
        return run
    # Treat these symbols as punctuation at a word boundary.
    leet_chars = (
        run
        if after_letter and before_letter
        else run.rstrip("@$!") if after_letter else run.lstrip("!")
    )
    return leet_chars.translate(substitutes)
