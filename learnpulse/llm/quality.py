"""Quality rules for documents: simple counts, and distance from ordinary text.

The base rules reject documents that are very short or mostly repeat
themselves.  The main rule compares two histograms of a document, its kinds of
characters and its use of each language's common words, with what is usual in
each language, by Jensen-Shannon distance.  Tables, shouting, symbol noise and
word lists differ from every language; ordinary text is close to one.

The references come from all documents, one for each language that has enough
text to tell what is usual.  A first pass finds words that may be common, a
second counts them and every document's histograms, and the exact counts then say
which words are common.  So the texts are read twice and never shuffled, and the
result does not depend on how they are dealt out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from learnpulse.llm.staging import Workspace

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Common words kept for each language, and candidates counted exactly to find them.
COMMON_WORDS = 64
CANDIDATES = 256
#: A language has a reference if its ordinary documents have this many words.  Documents
#: of others are not judged by their distance: nothing says what is usual there.
REFERENCE_WORDS = 2000
#: A word is common where it makes up this share of a language's words.
COMMON_SHARE = 0.002
#: Words counted before a block's candidates are handed on; bounds the counter's memory.
BLOCK_WORDS = 500_000

#: The shortest documents whose histograms say something, and the greatest ordinary distances (0 to 1).
GUARD_CHARS = 60
GUARD_WORDS = 40
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.45

CHARACTER_CLASSES = ("lower", "upper", "space", "mark", "symbol", "other")
_COUNTS = "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _class_table() -> np.ndarray:
    """The class of each character of the basic plane; later characters are ``other``.

    Digits have no class: a telephone number in a short text says little about it.
    """
    table = np.full(1 << 16, CHARACTER_CLASSES.index("other"), dtype=np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        if c.islower():
            table[code] = 0
        elif c.isupper():
            table[code] = 1
        elif c.isdigit():
            table[code] = len(CHARACTER_CLASSES)
        elif c.isspace():
            table[code] = 2
        elif c in ".,;:?'\"()-":
            table[code] = 3
        elif code < 128:
            table[code] = 4
    return table


def character_histogram(text: str, table: np.ndarray) -> list[int]:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.bincount(table[np.minimum(codes, 0xFFFF)], minlength=len(CHARACTER_CLASSES))[: len(CHARACTER_CLASSES)].tolist()


def split_words(text: str) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of five words that occurs twice or more in the document."""
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    mark = b"\x01" * WINDOW
    runs = zip(words, words[1:], words[2:], words[3:], words[4:])
    for at, run in enumerate(runs):
        before = first.setdefault(run, at)
        if before != at:
            covered[before : before + WINDOW] = mark
            covered[at : at + WINDOW] = mark
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}
    seen = 0

    def common() -> pd.DataFrame:
        """The block's frequent words; the empty word stands for all of them."""
        rows = [
            (lang, word.decode("utf-8", "replace"), n)
            for lang, words in counts.items()
            for least in [COMMON_SHARE * words.total()]
            for word, n in [*words.items(), (b"", words.total())]
            if n >= least
        ]
        return pd.DataFrame(rows, columns=["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if text:
                words = split_words(text)
                counts.setdefault(lang, Counter()).update(words)
                seen += len(words)
                if seen >= BLOCK_WORDS:
                    yield common()
                    counts.clear()
                    seen = 0
    yield common()


def candidate_words(docs: DataFrame) -> list[str]:
    """Words that may be common in a language, at most CANDIDATES for each.

    A word that makes up COMMON_SHARE of a language does so in at least one
    block of its words, so none is missed.  Languages without enough words for a
    reference need none.
    """
    texts = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = texts.mapInPandas(_candidates, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    whole = F.col("word") == ""
    sizes = F.sum(F.when(whole, F.col("n"))).over(Window.partitionBy("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(whole, F.desc("n"), "word"))
    found = counts.withColumn("size", sizes).withColumn("place", place)
    found = found.where((F.col("place") <= CANDIDATES) & ~whole & (F.col("size") >= REFERENCE_WORDS))
    return sorted(row["word"] for row in found.select("word").distinct().collect())


def measure(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Counts and histograms of every whole text: doc_id, lang, n_words and the base counts.

    ``characters`` has a count for each of CHARACTER_CLASSES; ``used`` and
    ``uses`` are the vocabulary words in the text and how often they occur.
    """
    index = {word.encode(): i for i, word in enumerate(vocabulary)}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _class_table()
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text or ""
                words = split_words(text)
                uses = Counter(filter(None.__ne__, map(index.get, words)))
                out.append((
                    len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                    repeated_words(words), character_histogram(text, table), list(uses), list(uses.values()),
                ))
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "used", "uses"]
            measured = pd.DataFrame(out, columns=names)
            measured.insert(0, "doc_id", batch["doc_id"].to_numpy())
            measured.insert(1, "lang", batch["lang"].to_numpy())
            yield measured

    schema = f"doc_id long, lang string, n_words long, {_COUNTS}, characters array<long>, used array<int>, uses array<long>"
    return docs.select("doc_id", "lang", "text").mapInPandas(rows, schema)


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def references(measured: DataFrame) -> tuple[list[str], list[int], np.ndarray, np.ndarray]:
    """(languages, common words, shares of character kinds, shares of common words).

    The shares of each language are those of all its documents that pass the base
    rules.  The last share of words is that of all others.
    """
    usable = measured.where(F.col("lang").isNotNull() & ~base_failed())
    kinds = [F.sum(F.col("characters")[i]).alias(f"c{i}") for i in range(len(CHARACTER_CLASSES))]
    totals = usable.groupBy("lang").agg(F.sum("n_words").alias("size"), *kinds).where(F.col("size") >= REFERENCE_WORDS).orderBy("lang").collect()
    sizes = {row["lang"]: row["size"] for row in totals}
    used = usable.select("lang", F.explode(F.arrays_zip("used", "uses")).alias("u")).groupBy("lang", "u.used").agg(F.sum("u.uses").alias("n"))
    counts: dict[str, dict[int, int]] = {lang: {} for lang in sizes}
    for row in used.where(F.col("lang").isin(list(sizes))).collect():
        counts[row["lang"]][row["used"]] = row["n"]
    common = set()
    for lang, found in counts.items():
        often = [word for word, n in found.items() if n >= COMMON_SHARE * sizes[lang]]
        common.update(sorted(often, key=lambda word: (-found[word], word))[:COMMON_WORDS])
    words = sorted(common)
    shares = np.array([[counts[lang].get(word, 0) for word in words] + [0] for lang in sizes], dtype=float).reshape(len(sizes), len(words) + 1)
    shares[:, -1] = np.array(list(sizes.values())) - shares.sum(axis=1)
    kinds_of = np.array([[row[f"c{i}"] for i in range(len(CHARACTER_CLASSES))] for row in totals], dtype=float).reshape(len(sizes), len(CHARACTER_CLASSES))
    even = lambda table: table / np.maximum(table.sum(axis=1, keepdims=True), 1)
    return list(sizes), words, even(kinds_of), even(shares)


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``shares`` from ``reference``."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(axis=1)
        b = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def judge(measured: DataFrame, usual: tuple[list[str], list[int], np.ndarray, np.ndarray]) -> DataFrame:
    """Add base_failed, the distances from the nearest language and the verdict."""
    languages, vocabulary, usual_kinds, usual_words = usual
    column = np.full(max(vocabulary, default=0) + 2, len(vocabulary))
    column[vocabulary] = np.arange(len(vocabulary))

    def nearest(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
        shares = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
        return np.min([distance(shares, reference) for reference in references], axis=0)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.iloc[start : start + 1000].copy()
                batch["character_distance"] = batch["word_distance"] = 0.0
                judged = (batch["lang"].isna() | batch["lang"].isin(languages)).to_numpy()
                if languages and judged.any():
                    kinds = np.array(batch["characters"].tolist(), dtype=float).reshape(len(batch), -1)
                    words = np.zeros((len(batch), len(vocabulary) + 1))
                    for i, (used, uses) in enumerate(zip(batch["used"], batch["uses"])):
                        words[i, column[np.minimum(np.asarray(used, dtype=int), len(column) - 1)]] = uses
                    words[:, -1] = batch["n_words"] - words[:, :-1].sum(axis=1)
                    batch["character_distance"] = np.where(judged & (kinds.sum(axis=1) >= GUARD_CHARS), nearest(kinds, usual_kinds), 0)
                    batch["word_distance"] = np.where(judged & (batch["n_words"] >= GUARD_WORDS), nearest(words, usual_words), 0)
                yield batch.drop(columns=["lang", "characters", "used", "uses"])

    fields = f"doc_id long, n_words long, {_COUNTS}, base_failed boolean, character_distance double, word_distance double"
    inputs = measured.withColumn("base_failed", base_failed())
    inputs = inputs.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "characters", "used", "uses")
    ordinary = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return inputs.mapInPandas(rows, fields).withColumn("kept", ~F.col("base_failed") & ordinary)


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang; others are ignored) with its counts and verdict.

    A null text has no words and fails.  A null language takes part in no
    reference but is judged like any other.  Repeated rows give repeated
    results; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    measured = Workspace(spark, "quality").save(measure(docs, candidate_words(docs)), "measured")
    return judge(measured, references(measured))
