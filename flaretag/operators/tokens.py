"""Text preprocessing on DataFrames: URL replacement, tokenization, stemming, lemmatization and stop word removal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.functions import text as texts
from flaretag.functions.stemming import stem_tokens
from flaretag.operators.lookup import LookupTable
from flaretag.session import checkpoint, create_small_dataframe

# Part-of-speech tags in the lexicon: noun, verb, adjective, adverb and satellite adjective.
POS_TAGS = ("n", "v", "a", "r", "s")
NOUN_POS_TAGS = ("n",)

MAX_INLINE_STOP_WORDS = 2000


class Lemmatizer:
    """Replaces tokens with their lemmas using a ``(form, lemma)`` lookup table."""

    def __init__(self, lemmas: DataFrame):
        self.table = lemmas
        self._lookup = LookupTable(lemmas, "form")

    @classmethod
    def from_lexicon(
        cls, lexicon: DataFrame, pos_tags: Sequence[str] = POS_TAGS
    ) -> Lemmatizer:
        """Build a lemmatizer from a ``(form, pos, lemma)`` lexicon by chaining one pass per POS tag.

        The passes are precomputed on the lexicon's own forms, so texts need only a single lookup.
        """
        forms_df = (
            lexicon.where(F.col("pos").isin(*pos_tags))
            .groupBy("form")
            .agg(
                F.map_from_entries(F.collect_set(F.struct("pos", "lemma"))).alias(
                    "by_class"
                )
            )
        )
        lemmas = forms_df.select("form", F.col("form").alias("lemma"))
        for pos_tag in pos_tags:
            lemmas = lemmas.join(
                forms_df.withColumnRenamed("form", "lemma"), "lemma", "left"
            ).select(
                "form",
                F.coalesce(F.try_element_at("by_class", F.lit(pos_tag)), "lemma").alias(
                    "lemma"
                ),
            )
        return cls(checkpoint(lemmas))

    def apply(self, rows: DataFrame, tokens: str) -> DataFrame:
        """Lemmatize the array column ``tokens``, leaving tokens without a lemma unchanged."""
        return self._lookup.substitute(rows, tokens, "lemma")


class StopWordFilter:
    """Removes tokens found in a table's ``word`` column, preserving order and duplicates among the rest."""

    def __init__(self, stop_words: DataFrame):
        self.table = stop_words.select("word")
        self._words = [word for (word,) in self.table.take(MAX_INLINE_STOP_WORDS + 1)]
        exceeds_inline_limit = len(self._words) > MAX_INLINE_STOP_WORDS
        self._lookup = LookupTable(self.table, "word") if exceeds_inline_limit else None

    @classmethod
    def english(cls, spark: SparkSession) -> StopWordFilter:
        """Load Spark's English stop words, split on apostrophes to match tokens. Excludes "let" (from "let's")."""
        tokens = {
            token
            for word in StopWordsRemover.loadDefaultStopWords("english")
            for token in word.split("'")
        }
        return cls(
            create_small_dataframe(
                spark, [(word,) for word in sorted(tokens - {"let"})], "word string"
            )
        )

    def apply(self, rows: DataFrame, tokens: str) -> DataFrame:
        """Remove stop words from the array column ``tokens``. Short lists are inlined as a set in the query plan."""
        if self._lookup:
            return self._lookup.select_keys(rows, tokens, found=False)
        return rows.withColumn(
            tokens, F.filter(tokens, lambda token: ~token.isin(self._words))
        )


@dataclass(frozen=True)
class TextCleaner:
    """A text cleaning pipeline whose optional steps run in field order.

    Stop word removal runs last, so stop words altered by stemming (``this`` to ``thi``) are not removed.
    """

    replace_urls: bool = True
    stem: bool = False
    lemmatizer: Lemmatizer | None = None
    stop_words: StopWordFilter | None = None

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        *,
        replace_urls: bool = True,
        stem: bool = False,
        lexicon: DataFrame | None = None,
        remove_stop_words: bool = True,
        stop_words: DataFrame | None = None,
    ) -> TextCleaner:
        """Build a cleaner that lemmatizes if ``lexicon`` is given. ``stop_words`` defaults to an English list."""
        remover = None
        if remove_stop_words:
            remover = (
                StopWordFilter.english(spark)
                if stop_words is None
                else StopWordFilter(stop_words)
            )
        return cls(
            replace_urls,
            stem,
            None if lexicon is None else Lemmatizer.from_lexicon(lexicon),
            remover,
        )

    def tokenize(self, rows: DataFrame, text: Column, *kept: str) -> DataFrame:
        """Return the ``kept`` columns and the ``tokens`` of ``text``. Null text yields an empty array."""
        tokens = texts.word_tokens(
            texts.replace_urls(text) if self.replace_urls else text
        )
        rows = rows.select(
            *kept, (stem_tokens(tokens) if self.stem else tokens).alias("tokens")
        )
        for step in (self.lemmatizer, self.stop_words):
            rows = step.apply(rows, "tokens") if step else rows
        return rows


def tokenize_lightly(
    rows: DataFrame, text: Column, lexicon: DataFrame, *kept: str
) -> DataFrame:
    """Tokenize text, lemmatize nouns, then lowercase all tokens. Punctuation and stop words are preserved."""
    tokenized_df = rows.select(*kept, texts.words_and_symbols(text).alias("tokens"))
    noun_lemmatizer = Lemmatizer(
        lexicon.where(F.col("pos").isin(*NOUN_POS_TAGS)).select("form", "lemma")
    )
    lowercase_tokens = F.transform("tokens", lambda token: F.trim(F.lower(token)))
    return noun_lemmatizer.apply(tokenized_df, "tokens").withColumn(
        "tokens", lowercase_tokens
    )
