"""Column expressions that normalize text to lowercase tokens or to a template with typed slots.

Tokens are words, numbers and unit symbols. As templates, "Ann ran 5 km" and "Bo Li ran 12 miles" both
become ``<name> ran <number> <unit>``. Both representations drop punctuation. In scripts written without
spaces, each character is a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME, NUMBER, UNIT = SLOTS = ("<name>", "<number>", "<unit>")

# English numerals.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
million billion dozen
""".split()

# Units of length, mass, volume, time, money, speed, temperature and proportion.
UNITS = """
mm cm km meter meters metre metres centimeter centimeters kilometer kilometers inch inches ft foot feet
yard yards mile miles
mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
$ € £ ¥ cent cents dollar dollars euro euros
mph kph ° degree degrees % percent
""".split()

# English determiners, pronouns, question words, auxiliaries, prepositions and conjunctions. Never treated as names.
FUNCTION_WORDS = """
a an the this that these those all any both each every no some
i you he she it we they my your his her its our their there
how what when where which who whom whose why
am are is was were be been do does did has have had can could must should would not
about after as at before between by during for from in into of on over than to under with
and because but if or since so then while
""".split()

# Thai, Lao, Tibetan and Burmese; Khmer; kana; Han characters; half-width kana.
UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}\x{FF66}-\x{FF9F}"
)

_LETTER = rf"[a-z[\p{{L}}&&[^{UNSPACED_SCRIPTS}]]]"
_LETTER_OR_MARK = rf"[{_LETTER}\p{{M}}]"
_WORD = (
    rf"{_LETTER}{_LETTER_OR_MARK}*+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥°%]|\p{{L}}\p{{M}}*+"
)
_NON_NAME_WORDS = "|".join(word.capitalize() for word in FUNCTION_WORDS + NUMBER_WORDS)
_NAME_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_NON_NAME_WORDS})(?!{_LETTER_OR_MARK})){_LETTER_OR_MARK}++"


def tokenize_lowercase(text: Column) -> Column:
    """Split text into lowercase tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def parts(text: Column) -> Column:
    """Tokenize text, preserving case and merging consecutive capitalised words into one token."""
    return F.regexp_extract_all(
        text, F.lit(f"{_NAME_WORD}(?: {_NAME_WORD})*+|{_WORD}"), 0
    )


def build_template(tokens: Column) -> Column:
    """Replace each token from ``parts`` with its slot placeholder, or lowercase it if no slot applies."""

    def normalize_token(token: Column, lowered: Column) -> Column:
        return (
            F.when(
                F.ascii(token).between(ord("0"), ord("9")) | lowered.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lowered.isin(UNITS), UNIT)
            .when(
                (token != lowered)
                & ~lowered.isin(FUNCTION_WORDS)
                & token.rlike(r"^\p{Lu}\p{Ll}"),
                NAME,
            )
            .otherwise(lowered)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def slot_value(token: Column) -> Column:
    """Return the token's last word in lowercase, so that a sentence-initial "Today Ann" still matches "Ann"."""
    return F.lower(F.substring_index(token, " ", -1))


def weight(token: Column) -> Column:
    """Score how informative a template token is: 0 for a slot, 1 for a function word and 2 otherwise."""
    return (
        F.when(token.isin(*SLOTS), 0).when(token.isin(FUNCTION_WORDS), 1).otherwise(2)
    )


def word_count(tokens: Column) -> Column:
    """Count tokens, treating each character of a script written without spaces as half a word."""
    return (
        F.size(tokens)
        - F.size(F.filter(tokens, lambda token: token.rlike(f"^[{UNSPACED_SCRIPTS}]")))
        / 2
    )
