"""Spelling variants: words one edit apart, found by permuterm rotations.

Every word is marked with a terminator and rotated to every position. Two words that
differ in one character have rotations that agree but for the last character; a word
with a character too many has a rotation that agrees with a whole rotation of the
shorter word but for its last character. So the rotations are sorted by what precedes
the last character, and each range of equal prefixes holds words that are all one
edit apart. A range has at most one word per character of the alphabet and one
whole rotation, however common the words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from qcgrade.llm.work import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"  # terminator: not a letter


def words(text: Column | str) -> Column:
    """The maximal runs of Latin letters of a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of `min_length` or more letters with `n`, their occurrences in all texts."""
    found = docs.select(F.explode(words(text)).alias("word")).where(F.length("word") >= min_length)
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def rotations(known: DataFrame) -> DataFrame:
    """Every rotation of every word, as a whole (`last` null) and parted from its last character.

    `counts` is false where the last character equals the one before it in the word:
    leaving out either gives the same shorter word, which then counts once.
    """
    at = F.col("at")
    places = known.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before, after = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    whole = places.select("word", "n", F.concat(after, F.lit(END), before).alias("prefix"),
                          F.lit(None).cast("string").alias("last"), F.lit(True).alias("counts"))
    last = F.expr("substring(word, at, 1)")
    parted = places.where(at > 0).select(
        "word", "n", F.concat(after, F.lit(END), F.expr("substring(word, 1, at - 1)")).alias("prefix"),
        last.alias("last"), ((at == 1) | (last != F.expr("substring(word, greatest(at - 1, 1), 1)"))).alias("counts"))
    return whole.unionByName(parted)


def neighbours(known: DataFrame) -> DataFrame:
    """Per word: `n_near`, how many words are one edit away, and the most frequent of them (`near`).

    `near` is a struct of its negated count and the word, so that ties go to the
    smallest word; it is null without neighbours.
    """
    prefix = Window.partitionBy("prefix")
    ranked = prefix.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidate = F.struct((-F.col("n")).alias("rank"), F.col("word").alias("word"))
    edited = F.col("last").isNotNull()
    scanned = rotations(known).withColumns({
        "first": F.first(candidate).over(ranked),
        "second": F.nth_value(candidate, 2).over(ranked),
        "edits": F.count_if(edited).over(prefix),
        "counted": F.count_if(edited & F.col("counts")).over(prefix),
        "wholes": F.count_if(~edited).over(prefix),
    })
    near = F.when(edited, F.col("edits") - 1 + F.when(F.col("counts"), F.col("wholes")).otherwise(0)).otherwise(F.col("counted"))
    best = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return scanned.select("word", "n", near.alias("here"), best.alias("best")).groupBy("word", "n").agg(
        F.sum("here").alias("n_near"), F.min("best").alias("near"))


def with_roots(forms: DataFrame) -> DataFrame:
    """`forms` (`word`, `form`, ...) with `root`: the last word that following forms leads to.

    Each pass doubles the steps taken, and a form is at least twice as frequent as its
    word, so a few passes do.
    """
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = joined.select("word", "root")
        if not joined.where("moved").limit(1).count():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """Groups the words of all texts by their most frequent spelling.

    Returns per word `n` (occurrences), `n_near` (words one inserted, deleted or replaced
    letter away), `form` with its count `form_n` (the most frequent of those, ties to the
    smallest, if it occurs `dominance` times as often; else null) and `root` (the last
    word that forms lead to, the word itself if it has none). Repeated rows count again;
    null texts and tables without words give no rows.
    """
    known = stored(vocabulary(docs, text, min_length, min_count), "vocabulary")
    best_n = -F.col("near.rank")
    found = neighbours(known).withColumn("dominated", F.coalesce(best_n >= dominance * F.col("n"), F.lit(False)))
    forms = stored(found.select(
        "word", F.when(F.col("dominated"), F.col("near.word")).alias("form"), "n", "n_near",
        F.when(F.col("dominated"), best_n).alias("form_n")), "spelling-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
