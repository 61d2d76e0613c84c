"""Post text functions: hashtags, the two cleaning variants, stop-word removal.

The cleaning rules are eight ordered steps. Order matters: links are removed
before mentions, and the tag marks go before punctuation, so the word of a tag
survives. The character classes are spelled out rather than written as
shorthands (``\\w``, ``\\s``), whose meaning differs between regex engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes of the stream's ASCII cleaner.
ASCII_WORD = "a-zA-Z0-9_"
ASCII_SPACE = "\\t-\\r "
ASCII_DIGIT = "0-9"
# Characters that end a line for the tag rule (a tag may not span them).
ASCII_LINE_BREAKS = "\\n\\r\\x{85}\\x{2028}\\x{2029}"

# Character classes of the training cleaner, which keeps accented letters.
UNICODE_WORD = "\\p{L}\\p{N}_"
UNICODE_SPACE = "\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}"
UNICODE_DIGIT = "\\p{Nd}"
UNICODE_LINE_BREAKS = "\\n"


def hashtags(text: Column) -> Column:
    """Tags as written: pieces of the text split on U+0020 that start with ``#``.

    Case, punctuation and embedded newlines stay; order and repeats are kept;
    a bare ``#`` counts. A null text gives an empty array. The lookbehind makes
    one regex pass equal to split-then-filter without building the pieces.
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit("(?<![^ ])#[^ ]*"), 0),
                      F.array().cast("array<string>"))


def cleaning_steps(unicode: bool = False) -> list[tuple[str, str]]:
    """Ordered (pattern, replacement) pairs of steps 2-7; step 1 lower-cases, 8 trims."""
    if unicode:
        word, space, digit, breaks = UNICODE_WORD, UNICODE_SPACE, UNICODE_DIGIT, UNICODE_LINE_BREAKS
    else:
        word, space, digit, breaks = ASCII_WORD, ASCII_SPACE, ASCII_DIGIT, ASCII_LINE_BREAKS
    return [
        (f"(?:http|www)[^{space}]+", ""),   # 2 links, even inside a word
        (f"@[{word}]+", ""),                # 3 mentions
        ("#", ""),                          # 3 tag marks (the tag's word stays)
        (f"[{digit}]", ""),                 # 4 digits
        (f"<[^{breaks}>]*>", ""),           # 5 each shortest <...> on one line
        (f"[^{word}{space}]", ""),          # 6 everything but word and space
        (f"[{space}]+", " "),               # 7 collapse white space
    ]


def clean_text(text: Column, unicode: bool = False) -> Column:
    """Lower-case and strip links, mentions, tag marks, digits, HTML tags and punctuation.

    ``unicode=False`` is the stream's ASCII variant (``Café`` -> ``caf``);
    ``unicode=True`` is the training variant that keeps letters and numbers of
    every script (``Café`` -> ``café``, ``x²`` stays). Null gives ``""``.
    Cleaning is not idempotent (``ht.tpx`` -> ``httpx`` -> ``""``).
    """
    c = F.lower(text)
    for pattern, replacement in cleaning_steps(unicode):
        c = F.regexp_replace(c, pattern, replacement)
    return F.coalesce(F.trim(c), F.lit(""))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text_sql(text_sql: str, unicode: bool = False) -> str:
    """The same cleaning as a Spark SQL expression (for saved model pipelines)."""
    expr = f"lower({text_sql})"
    for pattern, replacement in cleaning_steps(unicode):
        expr = f"regexp_replace({expr}, {_sql_string(pattern)}, {_sql_string(replacement)})"
    return f"coalesce(trim({expr}), '')"


def remove_stop_words_sql(cleaned_sql: str, stop_words: list[str]) -> str:
    """Spark SQL form of :func:`remove_stop_words`."""
    stop = ", ".join(_sql_string(w) for w in sorted(set(stop_words)))
    keep = f" AND NOT w IN ({stop})" if stop else ""
    return f"array_join(filter(split({cleaned_sql}, ' '), w -> w <> ''{keep}), ' ')"


def words(cleaned: Column) -> Column:
    """Cleaned text split on single spaces, empty pieces dropped."""
    return F.filter(F.split(cleaned, " "), lambda w: w != "")


def remove_stop_words(cleaned: Column, stop_words: list[str]) -> Column:
    """Words of cleaned text not in ``stop_words``, rejoined with single spaces.

    Order and repeats are kept; matching is exact. ``stop_words`` is a bounded
    word list (checked by the caller). The membership test is an ``IN``
    list, which the optimizer turns into a hash-set lookup.
    """
    stop = sorted(set(stop_words))
    if not stop:
        return F.array_join(words(cleaned), " ")
    kept = F.filter(words(cleaned), lambda w: ~w.isin(*stop))
    return F.array_join(kept, " ")


def trim_space(c: Column) -> Column:
    """Trim white space of any script (tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(c, f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", "")
