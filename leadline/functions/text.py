"""Column builders for contact text: phones, e-mails, keys and names.

All builders are JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: ColumnOrName) -> Column:
    """Remove every non-digit; null stays null."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, tabs included (``trim`` only drops spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: ColumnOrName) -> Column:
    """True for empty or whitespace-only text; null for null."""
    return strip_whitespace(c) == F.lit("")


def normalize_email(c: ColumnOrName) -> Column:
    """Strip Unicode whitespace and lower-case."""
    return F.lower(strip_whitespace(c))


def strip_country_code(c: ColumnOrName) -> Column:
    """Digits of a phone with one leading ``55`` removed (applied even to 11-digit numbers)."""
    return F.regexp_replace(digits_only(c), r"^55", "")


def last_chars(c: ColumnOrName, n: int = 11) -> Column:
    """Last ``n`` characters (all of the text when shorter)."""
    return F.right(_col(c), F.lit(n))


def phone_suffix(c: ColumnOrName, clean: str = "digits") -> Column:
    """Last 11 characters of a phone text.

    ``clean`` chooses what is removed first: ``'raw'`` nothing, ``'digits'`` every
    non-digit, ``'punct'`` only parentheses, dashes and spaces.
    """
    c = _col(c)
    if clean == "digits":
        c = digits_only(c)
    elif clean == "punct":
        c = F.translate(c, "()- ", "")
    elif clean != "raw":
        raise ValueError(f"unknown clean mode {clean!r}")
    return last_chars(c, 11)


def chat_contact_phone(c: ColumnOrName) -> Column:
    """The 11 characters of a chat contact id starting at the 3rd (after the ``55``)."""
    return F.substring(_col(c), 3, 11)


def contact_key(email: ColumnOrName, phone: ColumnOrName) -> Column:
    """``email;phone``; null when either part is null."""
    return F.concat(_col(email), F.lit(";"), _col(phone))


def concat_skip_nulls(*parts: ColumnOrName) -> Column:
    """Concatenate, treating nulls as empty text (two nulls give ``''``)."""
    return F.concat_ws("", *[_col(p) for p in parts])


def is_mobile(c: ColumnOrName) -> Column:
    """Brazilian mobile: 11 digits, the third being 9."""
    return _col(c).rlike(r"^[0-9]{2}9[0-9]{8}$")


def first_word(c: ColumnOrName) -> Column:
    """Text before the first space (``''`` when the text starts with a space)."""
    return F.substring_index(_col(c), " ", 1)


def title_letter_runs(c: ColumnOrName) -> Column:
    """Capitalise each run of letters and lower-case the rest: ``ANA-MARIA`` -> ``Ana-Maria``."""
    tokens = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(tokens, lambda t: F.initcap(t)), "")


def first_name_script(c: ColumnOrName) -> Column:
    """Greeting name as the dialer scripts write it: null becomes ``''``, letter runs title-cased."""
    return F.coalesce(title_letter_runs(first_word(c)), F.lit(""))


def first_name_notebook(c: ColumnOrName) -> Column:
    """Greeting name in the notebook style: null stays null, only the first character upper-cased."""
    w = first_word(c)
    return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))


def _fold(s: str | None) -> str:
    text = "None" if s is None else s
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii").upper()


@pandas_udf(StringType())
def _fold_accents_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(None if pd.isna(v) else v))


def fold_accents(c: ColumnOrName) -> Column:
    """NFKD-decompose, drop non-ASCII, upper-case; null folds to ``'NONE'``.

    Spark has no Unicode normaliser, so this one step runs as an Arrow-batched
    pandas UDF; ASCII-only text takes the JVM path.
    """
    from pyspark.sql import SparkSession

    from ..session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    c = _col(c)
    return F.when(c.isNull(), F.lit("NONE")).when(
        c.rlike(r"^[\x00-\x7F]*$"), F.upper(c)).otherwise(_fold_accents_udf(c))


def percent_half_even(part: str, whole: str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even at ``places`` decimals, exactly.

    Integer arithmetic avoids the double rounding that ``bround`` on a float shows
    at ties; null when ``whole`` is 0 or null.
    """
    scale = 100 * 10 ** places
    q = f"(CAST({part} AS BIGINT) * {scale})"
    d = f"CAST({whole} AS BIGINT)"
    n = f"({q} div {d})"
    r = f"({q} - {n} * {d})"
    rounded = (f"CASE WHEN 2 * {r} > {d} THEN {n} + 1 WHEN 2 * {r} = {d} THEN {n} + ({n} % 2) "
               f"ELSE {n} END")
    return F.expr(f"CASE WHEN {d} = 0 OR {d} IS NULL THEN CAST(NULL AS DOUBLE) "
                  f"ELSE CAST({rounded} AS DOUBLE) / {10 ** places} END")


def strip_country_code_mode(c: ColumnOrName, mode: str = "always") -> Column:
    """Phone digits with the country code handled by ``mode``.

    ``always`` removes one leading ``55`` (the cleaning script, which also damages
    11-digit numbers of area code 55); ``by_length`` removes it only from 12- or
    13-digit numbers; ``never`` keeps the digits (the notebook).
    """
    d = digits_only(c)
    if mode == "always":
        return F.regexp_replace(d, r"^55", "")
    if mode == "by_length":
        return F.when(F.length(d).isin(12, 13) & d.startswith("55"), F.substring(d, 3, 1 << 30)).otherwise(d)
    if mode == "never":
        return d
    raise ValueError(f"unknown country-code mode {mode!r}")


def count_matching(tags: ColumnOrName, regex: str) -> Column:
    """Elements of a text array matching ``regex`` (case-insensitive); null elements do not count."""
    hits = F.filter(_col(tags), lambda t: F.coalesce(t.rlike("(?iu)" + regex), F.lit(False)))
    return F.coalesce(F.size(hits), F.lit(0))


def any_matching(tags: ColumnOrName, regex: str) -> Column:
    """Whether some element matches; never null (an empty or null array gives false)."""
    return F.coalesce(F.exists(_col(tags), lambda t: F.coalesce(t.rlike("(?iu)" + regex), F.lit(False))),
                      F.lit(False))


def batch_file_name(template: str, **parts: Column) -> Column:
    """File name from a ``{name}`` template whose fields are columns (or literals)."""
    import string
    pieces = []
    for text, field, _, _ in string.Formatter().parse(template):
        if text:
            pieces.append(F.lit(text))
        if field:
            value = parts[field]
            pieces.append((value if isinstance(value, Column) else F.lit(value)).cast("string"))
    return F.concat(*pieces)
