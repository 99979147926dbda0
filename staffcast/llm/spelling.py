"""Which words of a corpus are spelling variants of more frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into the other. The
vocabulary is indexed by position: for each place and letter, one bit per word tells whether
the word has that letter there. Reading a word letter by letter, a few bit operations then keep
two sets for 64 words at a time: those equal so far, and those with one difference so far.

Near words share their first or their second half, whichever the difference is not in. So
only words with a common half meet in one index, and crowded halves are dealt over several.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.session import stored
from staffcast.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """The vocabulary of whole ``text``s: ``word, n``.

    Words are longest runs of letters of the Latin-1 alphabet, A-Z read as a-z. Null and empty
    texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least_letters},}})"), F.lit(1))
    found = documents.select(F.explode(runs).alias("run")).groupBy("run").count()
    return (
        found.groupBy(F.translate("run", UPPER, LOWER).alias("word"))
        .agg(F.sum("count").alias("n"))
        .where(F.col("n") >= least_count)
    )


def near_pairs(words: np.ndarray, asks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i, j) of one difference: i among ``asks`` with ``length`` letters, j any word as long or one longer.

    The third result tells whether the first halves of a pair are the same.
    """
    letters = np.array(words, f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    blocks = -(-len(words) // 64)

    def as_bits(flags: np.ndarray) -> np.ndarray:
        room = np.zeros((len(flags), blocks * 64), bool)
        room[:, : len(words)] = flags
        return np.packbits(room, axis=1, bitorder="little").view(np.uint64)

    has = np.stack([as_bits(at == np.arange(len(alphabet))[:, None]) for at in codes.T])  # place, letter, words
    longer = as_bits(letters[None, :, length] != 0)[0]

    asking = np.flatnonzero(asks & (letters[:, length] == 0))
    found = []
    for some in np.array_split(asking, max(1, len(asking) * blocks // 65_536)):
        same = np.full((len(some), blocks), ~np.uint64(0))
        replaced, inserted = np.zeros_like(same), np.zeros_like(same)
        half = same
        for place in range(length):
            letter = codes[some, place]
            here, next_ = has[place, letter], has[place + 1, letter]
            replaced = (replaced & here) | (same & ~here)
            inserted = (inserted | same) & next_
            same = same & here
            if place + 1 == length // 2:
                half = same
        near = (replaced & ~longer) | ((inserted | same) & longer)
        row, block = np.nonzero(near)
        inside = np.unpackbits(near[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(inside)
        shared = half[row[at], block[at]] >> bit.astype(np.uint64) & np.uint64(1)
        found.append((some[row[at]], block[at] * 64 + bit, shared.astype(bool)))
    i, j, shared = (np.concatenate(part) for part in zip(*found, strict=True))
    real = j < len(words)  # the last block has room for more words
    return i[real], j[real], shared[real]


def best_near(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of one index: its number of near words there, and the most frequent of them."""
    length, first_half = int(rows["length"].iloc[0]), bool(rows["first_half"].iloc[0])
    words, n = rows["word"].to_numpy(str), rows["n"].to_numpy(np.int64)
    listed, asks = rows["listed"].to_numpy(bool), rows["asks"].to_numpy(bool)
    i, j, shared = near_pairs(words, asks, length)
    kept = listed[j] & (shared == first_half)  # a pair with both halves in common counts once
    i, j = i[kept], j[kept]
    longer = np.char.str_len(words)[j] > length
    i, j = np.concatenate((i, j[longer])), np.concatenate((j, i[longer]))
    rank = np.empty(len(words), np.int64)
    order = np.lexsort((words, -n))
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, i, rank[j])
    has = np.flatnonzero(best < len(words))
    top = order[best[has]]
    return pd.DataFrame({
        "word": words[has], "n_near": np.bincount(i, minlength=len(words))[has], "near": words[top], "near_n": n[top]
    })


def near_words(vocabulary: DataFrame, index_words: int = 4_096) -> DataFrame:
    """Every word with near words: ``word, n_near``, and ``near, near_n`` of the most frequent one.

    ``vocabulary`` has distinct ``word`` of at least two letters, and ``n``. Ties go to the smallest
    word in code-point order. An index holds about ``index_words``, fewer if they are very long.
    """
    letters = F.length("word")
    pairs_of = F.explode(F.array(letters, letters - 1))  # with words as long or longer, and with shorter ones
    sides = vocabulary.select("word", "n", pairs_of.alias("length")).where("length > 0").select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first_half")
    )
    half = F.expr("length div 2").cast("int")
    part = F.when(F.col("first_half"), F.substring("word", F.lit(1), half)).otherwise(
        F.expr("right(word, length - length div 2)")
    )
    room = F.greatest(F.lit(64), F.least(F.lit(index_words), F.expr(f"{index_words * 16} div length")))
    # n distinct lengths need about n * n / 2 letters, so even a vocabulary of 100 GB has a few MB of them
    lengths = sides.groupBy("length", "first_half").agg(F.count("*").alias("entries"))
    dealt = sides.join(F.broadcast(lengths), ["length", "first_half"]).withColumn(
        "bucket", F.pmod(F.xxhash64(part), F.ceil(F.col("entries") / room))
    )
    keys = ["length", "first_half", "bucket"]
    # a crowded half: its words are dealt over several indexes, and each word asks all of them
    crowded = dealt.groupBy(keys).agg(F.ceil(F.count("*") / (4 * F.first(room))).alias("parts"))
    own = F.pmod(F.xxhash64(F.lit("part"), "word"), F.col("parts"))
    cells = F.expr("""
        concat(
          transform(sequence(0, parts - 1), x -> struct(own as asking, x as index, true as asks, x = own as listed)),
          transform(filter(sequence(0, parts - 1), x -> x <> own), x -> struct(x as asking, own as index, false as asks, true as listed))
        )""")
    return (
        dealt.join(crowded, keys)
        .withColumn("own", own)
        .select("word", "n", *keys, F.explode(cells).alias("cell"))
        .select("word", "n", *keys, "cell.*")
        .groupBy(*keys, "asking", "index")
        .applyInPandas(best_near, "word string, n_near bigint, near string, near_n bigint")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    )


def final_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` of every word to the last one: ``word, root``. Forms must not run in circles.

    Each pass doubles the distance covered, so long chains take few passes.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left"), "word-roots")
        moved = not roots.where("further is not null").isEmpty()
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_variants(
    documents: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Group the words of all ``text``s by spelling: ``word, form, root, n, n_near, form_n``.

    Words have ``least_letters`` and occur ``least_count`` times at least. The form of a word is its
    near word that occurs most often (``form_n`` times), if that is ``times`` as often or more,
    else null. The root is where the forms end, the word itself if it has none. Ties go to the
    smallest word in code-point order. ``times`` must be above 1. Without words the result is empty.
    """
    vocabulary = stored(word_counts(documents, least_letters, least_count), "vocabulary")
    frequent = F.col("near_n") >= times * F.col("n")
    words = stored(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word",
            F.when(frequent, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    return words.join(final_forms(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """``spelling_variants`` of all documents."""
    return spelling_variants(read_table(spark, tables, "documents", ["text"]))
