"""Line-first cleaning: judge each line, remove the lines that fail, then judge what is left.

Three groups of rules look at one line at a time:

- punctuation: a line of prose does not consist of shouted or decorated words;
- navigation: a line is not a menu, a breadcrumb trail or a table of cells;
- boilerplate: a line is not a cookie notice, a sharing prompt, a copyright footer or the like.

A document is rejected when its own measures fail (too short, or most words repeat) or when the
removed lines held more than ``max_loss`` of its word characters. Everything is a column
expression on one row, so the whole operator is one projection without a shuffle, and a very
common line or a large source costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import SPACES, once, split_words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS = 0.4

# Phrases that mark a line as page furniture when the line is short enough to hold little else.
BOILERPLATE = (
    "all rights reserved", "terms of (?:use|service)", "privacy policy", "cookie (?:policy|settings)",
    "(?:we|this site) uses? cookies", "accept (?:all )?cookies", "enable javascript", "click here",
    "read more", "sign (?:in|up)", "log ?in", "subscribe (?:now|to)", "follow us", "share (?:this|on)",
    "skip to (?:main )?content", "back to top", "lorem ipsum", "powered by", "add to cart",
)
BOILERPLATE_LINE = r"(?i)\b(?:" + "|".join(BOILERPLATE) + r")\b"
BOILERPLATE_MAX_WORDS = 20


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` occur in ``text``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _placed_windows(words: Column) -> Column:
    """Hash and start of every three-word window, in order of the hash; ``words`` is a plain column."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))
    return F.sort_array(F.transform(starts, window))


def _repeated_starts(placed: Column) -> Column:
    """Starts, ascending, of the windows that occur at least twice: equal neighbours in hash order."""
    same = lambda x, i: (x["h"] == F.get(placed, i - 1)["h"]) | (x["h"] == F.get(placed, i + 1)["h"])
    repeated = F.filter(placed, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    return F.sort_array(F.transform(repeated, lambda x: x["at"]))


def _covered_words(starts: Column) -> Column:
    """Words inside the three-word windows at ``starts``; each adds what the next does not cover."""
    own = F.transform(starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(3)), F.lit(3)))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)


def line_fails(line: Column) -> Column:
    """True for a line with words that breaks a punctuation, navigation or boilerplate rule."""
    words = F.length(F.regexp_replace(F.trim(line, F.lit(SPACES)), r"[^ \t-\r]+", "")) + 1
    shouted = _count(line, "!?*#$%&~^=_") * 2 > words
    cells = (_count(line, "|>»•·") * 4 > words) & (_count(line, "|>»•·") >= 2)
    furniture = (words <= BOILERPLATE_MAX_WORDS) & line.rlike(BOILERPLATE_LINE)
    return (words >= 2) & (shouted | cells) | furniture


def apply_quality_rules(docs: DataFrame, max_loss: float = MAX_LOSS) -> DataFrame:
    """``docs`` with measures, the cleaned text and the verdict; every input row stays.

    Added (an input column of the same name is replaced): ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``lines_removed``,
    ``kept_share`` (word characters left after line removal), ``clean_text`` and ``kept``.
    A null text has no words, fails, and its ``clean_text`` is empty. Repeated rows get equal
    verdicts. Lines without a word are never removed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: F.trim(line, F.lit(SPACES)) != ""
    chars = lambda lines: F.length(F.translate(F.array_join(lines, ""), SPACES, "")).cast("long")

    parts = docs.withColumns({"_words": once(split_words(F.col("text"))), "_lines": once(F.split(text, "\n", -1))})
    parts = parts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "_worded": F.filter("_lines", has_word),
        "_windows": once(_placed_windows(F.col("_words"))),
        "_good": once(F.filter("_lines", lambda x: ~(has_word(x) & line_fails(x)))),
    })
    parts = parts.withColumns({
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
        "_at": once(_repeated_starts(F.col("_windows"))),
        "lines_removed": (F.size("_lines") - F.size("_good")).cast("long"),
        "clean_text": F.array_join("_good", "\n"),
        "kept_share": F.when(F.col("word_chars") > 0, chars(F.col("_good")) / F.col("word_chars")).otherwise(0.0),
    })
    parts = parts.withColumn("n_repeat_words", once(_covered_words(F.col("_at"))))
    parts = parts.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    parts = parts.withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= 1 - max_loss))
    return parts.drop("_words", "_lines", "_worded", "_windows", "_good", "_at")
