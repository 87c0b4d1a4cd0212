"""Spelling variants of words, found with permuterm rotations.

A word with an end mark behind it has one rotation for each of its characters
and one for the mark. A replaced character stands last in one rotation of both
words, so the two rotations begin alike up to it; a missing character makes a whole
rotation of the shorter word the beginning of a rotation of the longer one. Sorted
rotations therefore hold near words in ranges that share all but the edited
character: one word of the shorter length at most, and one for each letter that
can stand in the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwatch.llm.tables import stored

#: Ends a word in its rotations; no word holds it.
END = "\\0"
#: Letters of words: ASCII letters and the code points from U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Words have at least so many characters and occurrences.
LENGTH, TIMES = 7, 2
#: A near word is the form of a word if it occurs so many times as often.
RATIO = 10


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Rows ``key, word``: all maximal runs of letters of at least ``length`` characters, A-Z lower-cased.

    A null text has none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{length},}}"), F.lit(0))
    found = docs.select(F.col(key), F.explode(runs).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return found.select(key, F.translate("run", upper, upper.lower()).alias("word"))


def near_words(counts: DataFrame) -> DataFrame:
    """For words with at least one near word: how many there are, and the most frequent of them and the word itself.

    ``counts`` holds distinct ``word`` values with their number ``n``. Near words
    differ by one inserted, deleted or replaced character. ``top`` is
    (-n, word), so that the smallest one has the largest number, then the first word.
    """
    gaps = F.expr(f"""inline(concat(
        transform(sequence(1, length(word)), i -> struct(concat(substr(word, i + 1), '{END}', left(word, i - 1)) as range, substr(word, i, 1) as letter)),
        transform(sequence(0, length(word)), i -> struct(concat(substr(word, i + 1), '{END}', left(word, i)) as range, '' as letter))
    ))""")
    rotations = counts.where("word <> ''").select("n", gaps).repartition("range")
    # The word of a rotation, put together only behind the shuffle.
    whole = F.concat(F.substring_index("range", "\0", -1), "letter", F.substring_index("range", "\0", 1))
    one_range = Window.partitionBy("range")
    # Deleting any letter of a run of equal ones gives the same word: only the first one counts for that pair.
    gap, first = F.col("letter") != "", (F.col("letter") != "") & (F.col("letter") != F.right("range", F.lit(1)))
    ranged = rotations.withColumn("word", whole).select(
        "word",
        F.when(gap, F.count_if(gap).over(one_range) - 1 + F.when(first, F.count_if(~gap).over(one_range)).otherwise(0))
        .otherwise(F.count_if(first).over(one_range)).alias("near"),
        F.min(F.struct((-F.col("n")).alias("less"), "word")).over(one_range).alias("top"),
    )
    return ranged.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("top").alias("top"))


def roots(links: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the last form, as ``word, root``.

    Each round doubles the steps taken. A form is ``RATIO`` times as frequent as
    its word, so a chain has fewer than 20 links and the rounds are few.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(
            reached.drop("moved").join(onward, "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        if reached.where("moved").isEmpty():
            return reached.drop("moved")


def group_variants(words: DataFrame, length: int = LENGTH, times: int = TIMES, ratio: int = RATIO) -> DataFrame:
    """Each frequent word with its near words, its form and the root of its forms.

    ``words`` has one row per occurrence in column ``word``; null and short words
    are left out, and so are words with fewer than ``times`` occurrences. The form
    of a word is its most frequent near word (of equals the first in code-point
    order) if that occurs at least ``ratio`` times as often. Returns ``word, form,
    root, n, n_near, form_n``; a word without form is its own root.
    """
    counts = words.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)
    counts = stored(counts, "word-counts")
    has_form = -F.col("top.less") >= ratio * F.col("n")
    found = stored(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("top.word")).alias("form"), F.when(has_form, -F.col("top.less")).alias("form_n"),
        ),
        "variants",
    )
    rooted = found.join(roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
