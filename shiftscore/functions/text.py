"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad .. hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space. Spark's
# trim() alone removes only ASCII spaces.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# Cell texts that an attendance grid uses to mean "no value".
ROSTER_NULL_TOKENS = ("", "nan", "None")


# The same characters as a Spark SQL string literal.
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "'"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    if isinstance(col, str):
        return F.expr(strip_ws_sql(f"`{col}`"))
    return F.btrim(col, F.lit(WHITESPACE))


def strip_ws_sql(expr: str) -> str:
    """SQL text of ``strip_ws`` applied to the SQL expression ``expr``."""
    return f"btrim({expr}, {WHITESPACE_SQL})"


def null_tokens_sql(expr: str, tokens: tuple[str, ...] = ROSTER_NULL_TOKENS) -> str:
    """SQL text of ``null_tokens_to_null`` applied to ``expr``."""
    stripped = strip_ws_sql(expr)
    listed = ", ".join("'" + t + "'" for t in tokens)
    return f"CASE WHEN {stripped} IN ({listed}) THEN NULL ELSE {stripped} END"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.trim(_c(col))


def clean_key(col: Column | str) -> Column:
    """Normalise a business-key text.

    Outer white space goes, then one trailing ``.0`` (a number exported as
    a float); an empty result or ``nan`` becomes NULL. Inner characters are
    never changed, so ``123.00`` stays as it is.
    """
    if isinstance(col, str):
        return F.expr(clean_key_sql(f"`{col}`"))
    text = strip_ws(col)
    stripped = F.when(text.endswith(".0"),
                      text.substr(F.lit(1), F.length(text) - 2)).otherwise(text)
    return F.when(~stripped.isin("", "nan"), stripped)


def clean_key_sql(expr: str) -> str:
    """SQL text of ``clean_key`` applied to the SQL expression ``expr``."""
    text = strip_ws_sql(expr)
    cut = f"CASE WHEN endswith({text}, '.0') THEN substring({text}, 1, length({text}) - 2) ELSE {text} END"
    return f"CASE WHEN {cut} IN ('', 'nan') THEN NULL ELSE {cut} END"


def null_tokens_to_null(col: Column | str,
                        tokens: tuple[str, ...] = ROSTER_NULL_TOKENS) -> Column:
    """Strip a cell and turn the null tokens into NULL."""
    if isinstance(col, str):
        return F.expr(null_tokens_sql(f"`{col}`", tokens))
    stripped = strip_ws(col)
    return F.when(~stripped.isin(*tokens), stripped)


def norm_upper(col: Column | str) -> Column:
    """Trim ASCII spaces and upper-case, as codes are compared."""
    return F.upper(F.trim(_c(col)))


def name_key(col: Column | str) -> Column:
    """A person's name as it is compared: outer white space removed, inner
    runs of it made one space, upper-cased."""
    spaced = F.translate(_c(col), WHITESPACE, " " * len(WHITESPACE))
    return F.upper(F.trim(F.regexp_replace(spaced, " +", " ")))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
