"""Find many phrases at once in texts, by whole words.

A text becomes its word sequences of the lengths that phrases have, and an equi-join with the
phrases' own words finds those that occur. A text's work grows with its length, not with the
number of phrases, and only occurrences are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of letters and digits of any script; everything else separates words.
WORD = r"([\p{L}\p{Nd}]+)"


def words_of(text: str | Column) -> Column:
    """The words of a text in lower case, in order; null for a null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(1))


def occurrences(texts: DataFrame, phrases: DataFrame, key: str, text: str) -> DataFrame:
    """(key, start, n_words, and the columns of `phrases`) for each place where a phrase occurs.

    Words must stand next to each other and in order; case and what lies between them don't
    matter. `phrases` has a column `phrase`; one without words never occurs.
    """
    phrases = phrases.withColumn("__words", words_of("phrase")).where(F.size("__words") > 0)
    phrases = phrases.withColumn("__sequence", F.array_join("__words", " ")).withColumn("n_words", F.size("__words")).drop("__words")
    lengths = phrases.agg(F.array_sort(F.collect_set("n_words")).alias("lengths"))
    split = texts.select(key, words_of(text).alias("words")).where(F.size("words") > 0).crossJoin(F.broadcast(lengths))

    def sequences(n: Column) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("start"), F.array_join(F.slice("words", at, n), " ").alias("__found")))

    found = split.select(key, F.inline(F.flatten(F.transform("lengths", sequences))))
    return found.join(phrases, F.col("__found") == F.col("__sequence")).drop("__found", "__sequence")


def stated_values(texts: DataFrame, phrases: DataFrame, key: str, text: str, fields: list[str]) -> DataFrame:
    """(key, *fields): the value that each text states for each field, null where it states none.

    `phrases` has phrase_id, field, value and phrase. The occurrence that starts first decides; of
    several at one word, the longest phrase, then the smallest phrase_id. So a longer phrase that
    denies something wins over the shorter one inside it. Texts without occurrences have no row.
    """
    found = occurrences(texts, phrases, key, text)
    place = F.struct("start", (-F.col("n_words")).alias("length"), "phrase_id", "value")
    firsts = [F.min(F.when(F.col("field") == f, place))["value"].alias(f) for f in fields]
    return found.groupBy(key).agg(*firsts)
