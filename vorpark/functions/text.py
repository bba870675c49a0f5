"""Column functions on player names and feed cells, all built-in Spark expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_token(col, n: int) -> Column:
    """The n-th (1-based) part of a name split at single spaces; '' past the end."""
    return F.split_part(_c(col), F.lit(" "), F.lit(n))


def split_last_space(col) -> tuple[Column, Column]:
    """Split at the last space: (text before it, text after it).

    Without a space the whole text is the first part and the second is null,
    so ``'Sam Vale Jr. KC'`` gives ``('Sam Vale Jr.', 'KC')``.
    """
    s = _c(col)
    has_space = F.instr(s, " ") > 0
    head = F.when(has_space, F.regexp_replace(s, r" [^ ]*\z", "")).otherwise(s)
    tail = F.when(has_space, F.substring_index(s, " ", -1))
    return head, tail


def name_before_paren(col) -> Column:
    """Text before the first ``' ('``; all of it when there is none."""
    return F.substring_index(_c(col), " (", 1)


def team_in_paren(col) -> Column:
    """Text after the first ``'('`` up to the next ``'('`` or ``' -'``; null without ``'('``.

    ``'Ana Petrov (DEN - PF,C) DTD'`` gives ``'DEN'``; ``'Lee Roe (FA)'`` gives ``'FA)'``.
    """
    s = _c(col)
    between = F.substring_index(F.substring_index(s, "(", 2), "(", -1)
    return F.when(F.instr(s, "(") > 0, F.substring_index(between, " -", 1))


def strip_wrapper(col) -> Column:
    """Drop the first 7 characters and the last one: ``'Player(Sam Vale)'`` -> ``'Sam Vale'``."""
    s = _c(col)
    return s.substr(F.lit(8), F.char_length(s) - F.lit(8))


# Letters of Latin-1 Supplement and Latin Extended-A that fold to more than one
# ASCII letter, or that have no Unicode decomposition to an ASCII base letter.
SPECIAL_FOLDS = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "Th",
    "ĳ": "ij", "Ĳ": "IJ", "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "ð": "d",
    "Đ": "D", "Ð": "D", "ı": "i", "Ħ": "H", "ħ": "h", "ŉ": "n", "Ŋ": "N", "ŋ": "n",
    "Ŧ": "T", "ŧ": "t", "ĸ": "k",
}

# The code point ranges folded: Latin-1 Supplement and Latin Extended-A.
FOLD_RANGES = ((0x00C0, 0x00FF), (0x0100, 0x017F))


def _single_letter_folds() -> dict[str, str]:
    """One-to-one folds derived from Unicode decompositions (accent marks removed)."""
    table = {}
    for lo, hi in FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in SPECIAL_FOLDS or not ch.isalpha():
                continue
            base = unicodedata.normalize("NFKD", ch)[:1]
            if base.isascii() and base.isalpha():
                table[ch] = base
    return table


SINGLE_FOLDS = _single_letter_folds()


def ascii_fold(col) -> Column:
    """Fold accented Latin letters to ASCII (``'Ilić'`` -> ``'Ilic'``, ``'Weiß'`` -> ``'Weiss'``).

    Other characters, including other scripts, are kept. Folding twice equals
    folding once, and ASCII text is unchanged.
    """
    src = "".join(SINGLE_FOLDS)
    dst = "".join(SINGLE_FOLDS[c] for c in src)
    out = F.translate(_c(col), src, dst)
    for ch, rep in SPECIAL_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def cell(name: str, columns: str = "columns", cells: str = "cells") -> Column:
    """Value of the first column called ``name`` in a row's parallel name/cell arrays."""
    pos = F.array_position(F.col(columns), F.lit(name)).cast("int")
    return F.get(F.col(cells), pos - F.lit(1))
