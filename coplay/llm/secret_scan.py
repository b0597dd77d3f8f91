"""Secret detection and redaction.

Three fixed rules detect assignments to well-known key names, access key ids and long hexadecimal
strings. Other contexts, such as URLs, headers, command lines and prose, may contain a credential but
usually contain a placeholder or an ordinary word. In those contexts a value is flagged only if it
would be hard to guess in a dictionary attack using common passwords and the corpus vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.llm.columns import bind_once, unpack_rows, pack_row
from coplay.llm.guess_cost import MIN_WORD_CHARS, GuessCostEstimator
from coplay.llm.spans import find_matches, mask_spans, drop_nested_spans
from coplay.llm.words import text_or_empty
from coplay.sources.storage import materialize, scratch_scope

SECRET_KINDS = ("assign", "access", "hex")
# About ten million guesses.
MIN_BITS = 23.0
MAX_WORD_CHARS = 24

# Common passwords, followed by placeholders and words often used to describe credentials.
COMMON_WORDS = """
    password 123456 qwerty admin letmein welcome monkey dragon iloveyou football master sunshine
    princess login abc123 root guest secret default changeme example test sample dummy placeholder
    your here token key api user pass none null true false empty redacted hidden required optional
    missing invalid incorrect wrong expired string value enabled disabled authentication
""".split()


@dataclass(frozen=True)
class SecretDetector:
    """A prefix regex (``lead``) and a ``value`` regex, applied to texts that pass the ``hint`` prefilter.

    Matches from a ``by_rule`` detector bypass the guess cost threshold.
    """

    kind: str
    hint: str
    lead: str
    value: str
    min_chars: int = 6
    by_rule: bool = False


# A detector runs only if the lowercased text contains at least one of the keywords for its hint.
PREFILTER_KEYWORDS = {
    "name": (
        "pass",
        "pwd",
        "secret",
        "token",
        "key",
        "credential",
        "auth",
        "contraseña",
    ),
    "scheme": ("bearer", "basic"),
    "url": ("://",),
    "access": ("akia",),
    "any": ("",),
}
_KEY_NAME_PATTERN = "(?i:pass(?:word|wd|phrase|wort|e)?|pwd|secret|token|(?:api|access|private|secret)[_ -]?key"
_KEY_NAME_PATTERN += "|credentials?|auth|contraseña)"
_ASSIGNMENT_PATTERN = r"""["']? *+(?:=>|:=|[:=]) *+| is:? """
# An unquoted value, excluding trailing punctuation. Variable references such as ${NAME} do not match.
_UNQUOTED_VALUE_PATTERN = r"""(?![$<{%\[])[^\s"'`,;()<>]*[^\s"'`,;()<>.]"""
DETECTORS = (
    SecretDetector(
        "assign",
        "name",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?""",
        "[A-Za-z0-9+/_.=-]+",
        by_rule=True,
    ),
    SecretDetector("access", "access", "", "AKIA[A-Z0-9]+", min_chars=20, by_rule=True),
    SecretDetector(
        "hex", "any", "", "[0-9a-f]{24}[0-9a-f]*", min_chars=24, by_rule=True
    ),
    SecretDetector(
        "assign",
        "name",
        rf"""{_KEY_NAME_PATTERN}(?:{_ASSIGNMENT_PATTERN})["']""",
        r"""(?![$<{%\[])[^"'\n]++(?=["'])""",
    ),
    SecretDetector(
        "assign",
        "name",
        rf"{_KEY_NAME_PATTERN}(?:{_ASSIGNMENT_PATTERN})|--{_KEY_NAME_PATTERN} +",
        _UNQUOTED_VALUE_PATTERN,
    ),
    SecretDetector(
        "assign", "scheme", r"\b(?:Bearer|Basic) +", "[A-Za-z0-9+/_.=-]*[A-Za-z0-9=]"
    ),
    SecretDetector(
        "assign", "url", r"(?<![^/])[^\s:/@]++:", r"(?![$<{%\[])[^\s/@]++(?=@)"
    ),
)


def build_corpus_dictionary(docs: DataFrame, size: int = 30_000) -> list[str]:
    """Return the ``size`` most frequent words in the corpus, lowercased, for use as an attack dictionary."""
    word_pattern = F.lit(rf"\p{{L}}{{{MIN_WORD_CHARS},{MAX_WORD_CHARS}}}")
    words = docs.select(
        F.explode(F.regexp_extract_all(text_or_empty(), word_pattern, 0)).alias("word")
    )
    with scratch_scope():
        word_counts = materialize(
            words.groupBy(F.lower("word").alias("word")).count(), "word-counts"
        )
        # N word occurrences yield fewer than sqrt(2 N) distinct counts, so the histogram is small
        # enough to collect. It determines the frequency cutoff.
        histogram = sorted(
            word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        cumulative = zip(
            histogram, accumulate(n_words for _, n_words in histogram), strict=True
        )
        min_count = next(
            (count for (count, _), n_words in cumulative if n_words >= size), 1
        )
        top_words = (
            word_counts.where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "word")
            .limit(size)
        )
        return [row.word for row in top_words.collect()]


def find_secrets(
    docs: DataFrame, dictionary: Sequence[str] | None = None, min_bits: float = MIN_BITS
) -> DataFrame:
    """Add ``spans``: an array of ``kind``, ``start``, ``end``, ``by_rule``, ``value_start`` and ``bits``.

    A span extends from the key name, if any, to the end of the value; ``bits`` is the value's guess
    cost. Spans are sorted by start, then by kind in :data:`SECRET_KINDS` order. Null or empty texts
    have no spans. Rows are scanned independently, so ids and duplicates do not matter, and empty
    input gives empty output. Other columns are preserved, except that an existing ``spans`` column
    is replaced. ``dictionary`` defaults to the result of :func:`build_corpus_dictionary`.
    """
    return unpack_rows(_detect_spans(docs, dictionary, min_bits), "spans")


def redact_secrets(
    docs: DataFrame, dictionary: Sequence[str] | None = None, min_bits: float = MIN_BITS
) -> DataFrame:
    """Replace each secret value in ``text`` with ``[SECRET]``, leaving everything else unchanged."""
    value_spans = F.transform(
        "spans",
        lambda s: F.struct(
            *alias_columns(start=s.value_start, end=s.end, kind="'secret'")
        ),
    )
    redacted = F.col("row").withField(
        "text", mask_spans(F.col("row.text"), F.sort_array(value_spans))
    )
    return _detect_spans(docs, dictionary, min_bits).select(F.inline(F.array(redacted)))


def _detect_spans(
    docs: DataFrame, dictionary: Sequence[str] | None, min_bits: float
) -> DataFrame:
    words = [
        *COMMON_WORDS,
        *(build_corpus_dictionary(docs) if dictionary is None else dictionary),
    ]
    candidates = docs.select(
        pack_row(docs),
        F.explode(F.array(_find_candidates(text_or_empty()))).alias("found"),
    )
    costs = _make_guess_cost_udf(docs, words)(F.col("found.value"))
    scored_spans = F.zip_with(
        "found",
        costs,
        lambda span, bits: span.dropFields("value").withField("bits", bits),
    )
    secrets = F.filter(
        scored_spans, lambda span: span.by_rule | (span.bits >= min_bits)
    )
    return candidates.select(
        "row", drop_nested_spans(secrets, SECRET_KINDS).alias("spans")
    )


def _find_candidates(text: Column) -> Column:
    def run_detector(detector: SecretDetector, flags: Column) -> Column:
        def to_candidate(match: Column) -> Column:
            value = F.regexp_replace(match.value, rf"\A(?:{detector.lead})", "")
            span_fields = alias_columns(
                kind=F.lit(detector.kind), start=match.start, end=match.end
            )
            detail_fields = alias_columns(
                by_rule=F.lit(detector.by_rule), value_start=match.end - F.length(value)
            )
            return F.struct(*span_fields, *detail_fields, value.alias("value"))

        matches = find_matches(
            text, f"(?:{detector.lead}){detector.value}", flags[detector.hint]
        )
        return F.filter(
            F.transform(matches, to_candidate),
            lambda c: c.end - c.value_start >= detector.min_chars,
        )

    def evaluate_prefilters(lower_text: Column) -> Column:
        def contains_any(keywords: Sequence[str]) -> Column:
            return F.exists(
                F.lit(list(keywords)), lambda keyword: lower_text.contains(keyword)
            )

        return F.struct(
            *[
                contains_any(keywords).alias(name)
                for name, keywords in PREFILTER_KEYWORDS.items()
            ]
        )

    prefilter_flags = bind_once(F.lower(text), evaluate_prefilters)
    return bind_once(
        prefilter_flags,
        lambda flags: F.concat(
            *[run_detector(detector, flags) for detector in DETECTORS]
        ),
    )


def _make_guess_cost_udf(
    docs: DataFrame, words: list[str]
) -> Callable[[Column], Column]:
    """Build a pandas UDF that estimates guess costs. Only candidate values are sent to Python, not full texts."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(words)

    def estimate_costs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        estimator = GuessCostEstimator(broadcast_words.value)
        for batch in batches:
            yield pd.Series(
                [[estimator.bits(value) for value in values] for values in batch],
                dtype=object,
            )

    return F.pandas_udf(estimate_costs, "array<double>")
