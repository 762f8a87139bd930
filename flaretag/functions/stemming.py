"""Stemming as published in Porter, "An algorithm for suffix stripping" (1980)."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flaretag.functions.arrays import list_lengths, build_list_array

_STEM_CACHE_SIZE = 1 << 16

# Suffix tables from the paper: replacements for steps 1a, 2 and 3, and suffixes removed in step 4.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = frozenset(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()
)
_MAX_SUFFIX_LENGTH = 7


def _consonant_vowel_pattern(letters: str) -> str:
    """Map vowels to ``v`` and consonants to ``c``. The number of ``vc`` occurrences is Porter's measure."""
    pattern = ""
    for letter in letters:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(letters: str) -> int:
    return _consonant_vowel_pattern(letters).count("vc")


def _is_short_syllable(letters: str) -> bool:
    return (
        _measure(letters) == 1
        and _consonant_vowel_pattern(letters).endswith("cvc")
        and letters[-1] not in "wxy"
    )


def _split_suffix(word: str, suffixes: Container[str]) -> tuple[str, str]:
    """Return ``(base, suffix)`` for the longest matching suffix, or an empty suffix if none matches."""
    for start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        if word[start:] in suffixes:
            return word[:start], word[start:]
    return word, ""


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    base, suffix = _split_suffix(word, replacements)
    return (
        base + replacements[suffix]
        if suffix and _measure(base) >= min_measure
        else word
    )


def _strip_participle(word: str) -> str:
    base, suffix = _split_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        return base + "ee" if _measure(base) else word
    if not suffix or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return (
        base + "e"
        if base.endswith(("at", "bl", "iz")) or _is_short_syllable(base)
        else base
    )


def _strip_residual_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, _RESIDUAL_SUFFIXES)
    if suffix and _measure(base) > 1 and (suffix != "ion" or base.endswith(("s", "t"))):
        word = base
    if word.endswith("e") and _measure(word[:-1]) and not _is_short_syllable(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def porter_stem(word: str) -> str:
    """Stem a lowercase word. Digits count as consonants; words of up to two characters are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_replace_suffix(word, _PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    return _strip_residual_suffix(
        _replace_suffix(
            _replace_suffix(word, _DOUBLE_SUFFIXES, 1), _DERIVATIONAL_SUFFIXES, 1
        )
    )


def _stem_distinct(words: pa.Array, stemmer: Callable[[str], str]) -> pa.Array:
    encoded = words.dictionary_encode()
    stems = pa.array(
        [stemmer(word) for word in encoded.dictionary.to_pylist()], words.type
    )
    return stems.take(encoded.indices)


def _stem_words(words: pa.Array) -> pa.Array:
    return _stem_distinct(words, porter_stem)


def _stem_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stemmer = lru_cache(_STEM_CACHE_SIZE)(porter_stem)
    for tokens in batches:
        yield build_list_array(
            _stem_distinct(tokens.flatten(), cached_stemmer), list_lengths(tokens)
        )


def stem(word: Column) -> Column:
    """Apply the Porter stemmer to a column of words."""
    return F.arrow_udf(_stem_words, "string")(word)


def stem_tokens(tokens: Column) -> Column:
    """Stem each token in an array column. A per-task LRU cache avoids re-stemming common words."""
    return F.arrow_udf(_stem_lists, "array<string>")(tokens)
