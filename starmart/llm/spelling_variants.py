"""Spelling variants of words, found through sorted rotations.

A word gets an end mark and is written in all its rotations, as in a permuterm
index. Take the rotation that ends in the letter to be edited: without that
letter it is a prefix which the word shares with every word that has another
letter there, and which is a whole rotation of the word that lacks the letter.
So words one edit apart meet as one range of the sorted rotations. A range
holds no more words than there are letters, plus one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[a-zÀ-ÿ]+"
END = "\0"


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z lowered, and how often they occur.

    Words with fewer than ``min_length`` letters or ``min_count`` occurrences are
    left out. A NULL text has no words; repeated rows count each time.
    """
    text = F.translate(F.col(text_col), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _rotations(word: Column) -> Column:
    """All prefixes under which the word's edits are found.

    ``spare`` tells that the prefix lacks one letter of the word; ``first`` that this
    letter differs from the one before it, so that of equal letters in a row one counts.
    """
    def turned(start: Column, end: Column) -> Column:
        return F.concat(F.substring(word, start + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), end))

    at = F.sequence(F.lit(0), F.length(word))
    whole = F.transform(at, lambda i: F.struct(
        turned(i, i).alias("prefix"), F.lit(False).alias("spare"), F.lit(False).alias("first")))
    lacking = F.transform(F.slice(at, 1, F.length(word)), lambda i: F.struct(
        turned(i + 1, i).alias("prefix"), F.lit(True).alias("spare"),
        ((i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))).alias("first")))
    return F.concat(whole, lacking)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): words one edit apart, and the most frequent of them.

    An edit inserts, deletes or replaces one letter. ``best`` holds ``less`` (the count,
    negated) and ``word``; of equal counts the first in code-point order wins.
    Words without such a neighbour have no row.
    """
    rotations = words.select((-F.col("n")).alias("less"), "word", F.explode(_rotations(F.col("word"))).alias("r"))
    ranges = (rotations.groupBy("r.prefix")
              .agg(F.sort_array(F.collect_list(F.struct("less", "word", "r.spare", "r.first"))).alias("words"))
              .where((F.size("words") > 1) & F.exists("words", lambda w: w.spare)))

    def meets(a: Column, b: Column) -> Column:
        return F.when(a.spare & b.spare, a.word != b.word).otherwise((a.spare & a.first) | (b.spare & b.first))

    found = ranges.select(F.explode(F.transform("words", lambda a: F.struct(
        a.word.alias("word"), F.filter("words", lambda b: meets(a, b)).alias("near")))).alias("f"))
    return (found.where(F.size("f.near") > 0)
            .select("f.word", F.size("f.near").alias("n"), F.col("f.near")[0].alias("best"))
            .groupBy("word").agg(F.sum("n").alias("n_near"),
                                 F.min(F.struct("best.less", "best.word")).alias("best")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every row of ``words`` (word, n) with the spelling that it is a variant of.

    ``form`` is the most frequent word one edit away, if it occurs at least twice as
    often (``form_n`` times), else NULL; ``root`` is where following forms ends, the word itself
    if it has none. ``n_near`` counts the words one edit away. Words must be unique;
    rows with a NULL word or count are left out, and an empty table gives no rows.
    """
    scratch = Scratch(words, "spelling-variants")
    words = scratch.keep(words.select("word", F.col("n").cast("long").alias("n"))
                         .where("word is not null and n is not null"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    found = scratch.keep(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    # Counts double with each form, so the most frequent word bounds the length of
    # a chain; each turn doubles the number of forms that have been followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log2(max(words.agg(F.max("n")).first()[0] or 1, 2)) + 1
    for _ in range(math.ceil(math.log2(longest))):
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.keep(roots.join(later, "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
