"""Group spelling variants: rare words that differ by one letter from a much more frequent one.

Words one edit apart have letter multisets that, as binary vectors, differ in
two places at most. PartEnum signatures find them by equality alone: with the
letters dealt into four parts, some two parts hold the same letters in both
words. Vectors are compared among words of one length and the next shorter
one, and since one edit leaves one half of a word as it is, a signature also
holds that half, which keeps words with common letters in another order apart.
What shares a signature is checked for the exact distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored

#: A word is a longest run of these letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 5, 3
PARTS = 4
#: Letters by how common they are, so that dealing them out in turn fills the parts alike.
_COMMON_FIRST = "etaoinshrdlucmfwypvbgkqjxz" + "".join(map(chr, range(0xC0, 0x100)))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, with A-Z in lower case."""
    words = F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0)))
    return docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def signatures(word: Column) -> Column:
    """Hashes of which words at most one edit apart have one in common."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    parts = [_COMMON_FIRST[k::PARTS] for k in range(PARTS)]
    kept = [F.translate(letters, parts[a] + parts[b], "") for a, b in combinations(range(PARTS), 2)]
    found = []
    for longer in (0, 1):  # a word meets others of its length, and as the shorter one those with a letter more
        size = F.char_length(word) + longer
        half = F.floor(size / 2).cast("int")
        for side, end in enumerate((F.left(word, half), F.right(word, size - half))):
            found += [F.xxhash64(size, F.lit(side), end, F.lit(k), part) for k, part in enumerate(kept)]
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) exactly one inserted, deleted or replaced letter apart, in both directions.

    A word has many signatures, so a small table of words can mean a very large
    one of signatures; joins are told not to send it through the driver.
    """
    marked = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    side = lambda x: marked.select("signature", F.col("word").alias(f"word_{x}"), F.col("n").alias(f"n_{x}"))
    pairs = (side("a").join(side("b").hint("merge"), "signature")
             .filter((F.col("word_a") < F.col("word_b")) & (F.levenshtein("word_a", "word_b", 1) == 1))
             .select("word_a", "n_a", "word_b", "n_b").distinct())
    return pairs.select(F.explode(F.array(*[
        F.struct(F.col(f"word_{x}").alias("word"), F.col(f"word_{y}").alias("near"), F.col(f"n_{y}").alias("near_n"))
        for x, y in ("ab", "ba")])).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.filter("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of ``docs`` with the more frequent word that it is a variant of.

    Words are runs of Latin letters with A-Z in lower case, at least
    ``min_length`` letters long and occurring ``min_count`` times or more in
    all texts together. ``n_near`` counts the other words one edit away.
    ``form`` is the most frequent of them (of equals the first in code-point
    order) if it occurs at least twice as often as the word, else null;
    ``form_n`` is its count. ``root`` is where following forms ends: the word
    itself if it has none.

    Texts are read whole, null texts and texts without letters have no words,
    repeated rows count each time, other columns are not read, and an empty
    table gives an empty result.
    """
    words = stored(word_counts(docs, text).filter(
        (F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= 2 * F.col("n")
    judged = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return judged.join(_roots(judged.filter("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
