import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flaretag.functions import text
from flaretag.functions.labels import display_name
from flaretag.functions.stemming import porter_stem
from flaretag.operators import tokens
from flaretag.operators.tokens import Lemmatizer, StopWordFilter, TextCleaner
from flaretag.queries.text import stem_words, tokenize_stemmed
from flaretag.sources.tables import read_table
from tests.support import assert_same_rows, read_table_rows, tokenize_words

# Example words from Porter's paper, each followed by its expected stem after all five steps.
STEMS = """
    caresses caress  ponies poni  ties ti  caress caress  cats cat  feed feed  agreed agre
    plastered plaster  bled bled  motoring motor  sing sing  conflated conflat  troubled troubl
    sized size  hopping hop  tanned tan  falling fall  hissing hiss  fizzed fizz  failing fail
    filing file  happy happi  sky sky  relational relat  conditional condit  rational ration
    valenci valenc  hesitanci hesit  digitizer digit  conformabli conform  radicalli radic
    differentli differ  vileli vile  analogousli analog  vietnamization vietnam  predication predic
    operator oper  feudalism feudal  decisiveness decis  hopefulness hope  callousness callous
    formaliti formal  sensitiviti sensit  sensibiliti sensibl  triplicate triplic  formative form
    formalize formal  electriciti electr  electrical electr  hopeful hope  goodness good
    revival reviv  allowance allow  inference infer  airliner airlin  gyroscopic gyroscop
    adjustable adjust  defensible defens  irritant irrit  replacement replac  adjustment adjust
    dependent depend  adoption adopt  homologou homolog  communism commun  activate activ
    angulariti angular  homologous homolog  effective effect  bowdlerize bowdler  probate probat
    rate rate  cease ceas  controll control  roll roll  generalizations gener  oscillators oscil
""".split()


def test_porter_stem_matches_paper_examples():
    assert {word: porter_stem(word) for word in STEMS[::2]} == dict(
        zip(STEMS[::2], STEMS[1::2])
    )


@pytest.mark.parametrize(
    "word, stem",
    [
        ("is", "is"),
        ("this", "thi"),
        ("ies", "i"),
        ("ing", "ing"),
        ("eed", "eed"),
        ("dying", "dy"),
        ("saying", "sai"),
        ("yyy", "yyi"),
        ("seeing", "see"),
        ("boxed", "box"),
        ("archaeology", "archaeologi"),
        ("possibly", "possibli"),
        ("opinion", "opinion"),
        ("element", "element"),
        ("a11ing", "a1"),
        ("1990s", "1990"),
    ],
)
def test_porter_stem_handles_edge_cases_without_later_amendments(word, stem):
    assert porter_stem(word) == stem


def test_stem_words_returns_stem_and_count_for_every_word(spark, sample_dir):
    word_counts = Counter(
        word
        for row in read_table_rows(sample_dir, "messages")
        for word in tokenize_words(row[1])
    )
    assert_same_rows(
        stem_words(spark, sample_dir),
        [(word, porter_stem(word), n) for word, n in word_counts.items()],
    )


def test_tokenize_stemmed_matches_python_reference(spark, awkward_dir):
    stop_words = {word for (word,) in read_table_rows(awkward_dir, "stop_words")}

    def tokenize(message):
        words = tokenize_words(
            re.sub(text.URL_PATTERN, "urlplaceholder", message or "")
        )
        parts = [
            part
            for word in words
            for part in ([word[:3], word[3:]] if word in text.CONTRACTIONS else [word])
        ]
        return [stem for stem in map(porter_stem, parts) if stem not in stop_words]

    expected = [
        (row[0], tokenize(row[1])) for row in read_table_rows(awkward_dir, "messages")
    ]
    assert_same_rows(tokenize_stemmed(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "function, given, expected",
    [
        (text.replace_urls, "See http://a.io/x?y=1, now", "See urlplaceholder now"),
        (
            text.replace_urls,
            "https://b.io/~u#f HTTP://C.IO",
            "urlplaceholder~u#f HTTP://C.IO",
        ),
        (
            text.replace_urls,
            "http://a.io http://a.io/x",
            "urlplaceholder urlplaceholder",
        ),
        (text.normalize, " A🚨b,  İx! ", "a b   i x"),
        (text.word_tokens, "Route fermée!", ["route", "ferm", "e"]),
        (text.word_tokens, "We CANNOT go", ["we", "can", "not", "go"]),
        (text.word_tokens, "?!", []),
        (text.terms, "A route fermée_2 𝒜", ["route", "fermée_2"]),
        (text.words_and_symbols, "Don't\u00a0go!!", ["Don", "'", "t", "go", "!", "!"]),
    ],
)
def test_text_expressions(spark, function, given, expected):
    assert spark.range(1).select(function(F.lit(given))).first()[0] == expected


def test_every_cleaning_step_is_optional(spark, awkward_dir):
    lexicon_df = read_table(spark, awkward_dir, "lemma_lexicon")
    stop_word_filter = StopWordFilter(read_table(spark, awkward_dir, "stop_words"))

    def run_cleaner(**options):
        tokens_df = TextCleaner(**options).tokenize(
            spark.range(1), F.lit("This saws children ran http://a.io")
        )
        return " ".join(tokens_df.first()["tokens"])

    assert run_cleaner(replace_urls=False) == "this saws children ran http a io"
    assert (
        run_cleaner(stop_words=stop_word_filter) == "saws children ran urlplaceholder"
    )
    assert (
        run_cleaner(lemmatizer=Lemmatizer.from_lexicon(lexicon_df, "nv"))
        == "this see child run urlplaceholder"
    )
    assert (
        run_cleaner(lemmatizer=Lemmatizer.from_lexicon(lexicon_df, "vn"))
        == "this saw child run urlplaceholder"
    )
    fully_cleaned = run_cleaner(
        stem=True,
        lemmatizer=Lemmatizer.from_lexicon(lexicon_df, "v"),
        stop_words=stop_word_filter,
    )
    assert fully_cleaned == "thi see children run urlplacehold"


def test_removes_all_stop_words_when_list_exceeds_inline_limit(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_INLINE_STOP_WORDS", 3)
    stop_word_filter = StopWordFilter(spark.range(10).selectExpr("string(id) AS word"))
    tokens_df = TextCleaner(stop_words=stop_word_filter).tokenize(
        spark.range(1), F.lit("0 1 a 2 3 4 5 6 7 8 9 10 a")
    )
    assert tokens_df.first()["tokens"] == ["a", "10", "a"]


@pytest.mark.parametrize(
    "label, shown",
    [
        ("medical_help", "Medical Help"),
        ("next_24h", "Next 24H"),
        ("éTÉ-x²y", "Été-X²Y"),
        ("", ""),
    ],
)
def test_format_label_name(label, shown):
    assert display_name(label) == shown
