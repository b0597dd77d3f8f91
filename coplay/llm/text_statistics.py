"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.llm.columns import bind_once
from coplay.llm.words import WORD_PATTERN, split_words

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el las los no para por se su una y
""".split()

SENTENCE_END_PATTERN = r"""[.!?:…。]["'”»)]?\s*+\z"""

# Shares that do not depend on a text's length, as (part, whole).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "ended_line_share": ("n_ended_lines", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """A generator of ten counts for a non-null text; all are 0 for a text without words.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_stop_words``;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` and ``n_capitals``;
    - ``n_lines`` that hold a word, of which ``n_dup_lines`` equal an earlier line and
      ``n_ended_lines`` end like a sentence;
    - ``n_repeat_words``: words in any three-word window that the text holds twice or more.
    """

    def counts(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(text, "#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_letters": _count_characters(text, r"\p{L}\p{M}"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(
                F.filter(lines, lambda line: line.rlike(SENTENCE_END_PATTERN))
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in columns.items()]
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    both = bind_once(
        split_words(text),
        lambda words: bind_once(worded_lines, lambda lines: counts(words, lines)),
    )
    return F.inline(F.array(both))


def ratio_columns() -> dict[str, Column]:
    """The :data:`RATIOS` of the counts; null where the whole is 0."""
    return {name: F.try_divide(part, whole) for name, (part, whole) in RATIOS.items()}


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash puts equal ones side by side, so long texts cost n log n."""

    def window(start: Column) -> Column:
        key = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(key.alias("key"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def is_repeated(one: Column, at: Column) -> Column:
            return (one.key == F.get(windows, at - 1).key) | (
                one.key == F.get(windows, at + 1).key
            )

        starts = F.filter(windows, is_repeated).start
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2)))
            )
        )

    in_order = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    )
    return F.when(F.size(words) > 3, bind_once(in_order, covered)).otherwise(0)
