"""Text column expressions. All run in the JVM, and the tokenizers return an empty array for null text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import evaluate_once

# URL regex and its replacement token. Note that ``$-_`` is an ASCII character range.
URL_PATTERN = r"https?://[!$-_a-z]+"
URL_PLACEHOLDER = "urlplaceholder"

# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_WORD = r"[a-z0-9]+"
_TERM = r"[\p{L}\p{N}_]{2,}"
_WORD_OR_SYMBOL = r"[\p{L}\p{M}\p{N}_]+|\P{IsWhite_Space}"
_CONTRACTION_START = "|".join(
    f"{word[:3]}(?={word[3:]}(?![a-z0-9]))" for word in CONTRACTIONS
)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def urls(text: Column) -> Column:
    """Extract URLs in order of appearance."""
    return _extract_matches(text, URL_PATTERN)


def replace_urls(text: Column) -> Column:
    """Replace each URL with a placeholder token in a single pass."""
    return F.regexp_replace(text, URL_PATTERN, URL_PLACEHOLDER)


def normalize(text: Column) -> Column:
    """Lowercase the text, replace everything except ASCII letters and digits with spaces, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]", " "))


def extract_words(text: Column) -> Column:
    """Extract lowercase ASCII alphanumeric tokens for word embeddings."""
    return _extract_matches(F.lower(text), _WORD)


def ensure_word_tokens(df: DataFrame, text: Column) -> Column:
    """Tokenize a column of ``df`` with ``extract_words``, or return it unchanged if it is already a token array."""
    return (
        text if df.select(text).dtypes[0][1] == "array<string>" else extract_words(text)
    )


def word_tokens(text: Column) -> Column:
    """Tokenize like ``extract_words``, but split each of the ``CONTRACTIONS`` into two tokens."""
    return _extract_matches(F.lower(text), f"{_CONTRACTION_START}|{_WORD}")


def terms(text: Column) -> Column:
    """Extract lowercase tokens of two or more Unicode word characters for TF-IDF."""
    return _extract_matches(F.lower(text), _TERM)


def ensure_term_tokens(df: DataFrame, text: Column) -> Column:
    """Tokenize a column of ``df`` with ``terms``, or drop its null elements if it is already a token array."""
    return (
        F.array_compact(text)
        if df.select(text).dtypes[0][1] == "array<string>"
        else terms(text)
    )


def words_and_symbols(text: Column) -> Column:
    """Tokenize into Unicode words and individual non-whitespace symbols, preserving case."""
    return _extract_matches(text, _WORD_OR_SYMBOL)


def count_terms(tokens: Column) -> Column:
    """Return a struct of the distinct ``terms`` in code point order and their ``counts``.

    The sorted tokens are run-length encoded, so a long text needs one sort rather than a scan per term.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_tokens,
                lambda term, i: F.when(
                    ~term.eqNullSafe(F.get(sorted_tokens, i + 1)), i
                ),
            )
        )
        return evaluate_once(
            run_ends, lambda ends: build_term_counts(sorted_tokens, ends)
        )

    def build_term_counts(sorted_tokens: Column, ends: Column) -> Column:
        run_lengths = F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        )
        distinct_terms = F.transform(ends, lambda end: sorted_tokens[end])
        return F.struct(distinct_terms.alias("terms"), run_lengths.alias("counts"))

    return evaluate_once(F.sort_array(tokens), run_length_encode)
