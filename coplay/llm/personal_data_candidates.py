"""Candidate generation and feature extraction for PII spans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.llm.columns import bind_once
from coplay.llm.spans import find_matches

PII_KINDS = ("email", "ip", "card", "phone")

# Keywords in four languages that typically precede each PII kind, then those that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv6|host|client|server|address|logged|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|debit|carte|kreditkarte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefon|handy|téléphone|teléfono|móvil",
}
NON_PII_KEYWORDS = "order|invoice|isbn|serial|version|build|tracking|ref|sku|total|price|date|pages|id|visit"
UNIT_PATTERN = r"%|€|\$|usd|eur|km|kg|ms|bytes|people|units"
DATE_PATTERN = r"\A(?:(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d)\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int"), F.lit(256)) < 256,
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex run on texts that pass the ``hint`` prefilter; matches that satisfy ``rule`` are always accepted."""

    kind: str
    hint: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


# A generator only runs on texts that match its prefilter, to avoid unnecessary regex scans.
PREFILTER_PATTERNS = {
    "at": "@",
    "digit": "[0-9]",
    "colons": ":[0-9A-Fa-f]{0,4}:",
    "spelled": r"(?i)[\[({]at[\])}]| dot ",
}

# Lookbehinds and possessive quantifiers prevent quadratic run time and stack overflows on long runs of characters.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_LOOSE_EMAIL_PATTERN = rf"(?iU)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator("email", "at", _LOOSE_EMAIL_PATTERN),
    CandidateGenerator("email", "spelled", _LOOSE_EMAIL_PATTERN),
    CandidateGenerator(
        "ip", "colons", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}(?![0-9])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9])[0-9]{4}([ ./-]{0,3})[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", "digit", r"(?<![\w+])\(?\+?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
)
# Shorter matches cannot be a valid value of any PII kind.
MIN_SPAN_CHARS = 5


def generate_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators, each with its ``features``. Spans may overlap."""

    def find_candidates(generator: CandidateGenerator, flags: Column) -> Column:
        def to_candidate(match: Column) -> Column:
            by_rule = generator.rule(match.value) if generator.rule else F.lit(False)
            return F.struct(
                *alias_columns(kind=F.lit(generator.kind), by_rule=by_rule, match=match)
            )

        matches = find_matches(text, generator.pattern, flags[generator.hint])
        return F.transform(
            F.filter(matches, lambda match: match.end - match.start >= MIN_SPAN_CHARS),
            to_candidate,
        )

    def add_features(span: Column) -> Column:
        features = {
            name: value.cast("double")
            for name, value in _extract_features(span.kind, span.match).items()
        }
        span_fields = alias_columns(
            kind=span.kind,
            start=span.match.start,
            end=span.match.end,
            by_rule=span.by_rule,
        )
        return F.struct(
            *span_fields, F.struct(*alias_columns(**features)).alias("features")
        )

    prefilter_flags = F.struct(
        *[
            text.rlike(pattern).alias(name)
            for name, pattern in PREFILTER_PATTERNS.items()
        ]
    )
    candidates = bind_once(
        prefilter_flags,
        lambda flags: F.concat(
            *[find_candidates(gen, flags) for gen in CANDIDATE_GENERATORS]
        ),
    )
    return F.transform(candidates, add_features)


def _extract_features(kind: Column, match: Column) -> dict[str, Column]:
    value = match.value
    before = match.before
    after = match.after

    def is_preceded_by(keywords: str) -> Column:
        """Check whether any keyword appears in the three words before the match."""
        return before.rlike(rf"(?iU)\b(?:{keywords})(?:\W+\w+){{0,2}}\W+\z")

    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit(r"\w+"), 0), lambda group: F.length(group)
    )
    return {
        **{f"is_{pii_kind}": kind == pii_kind for pii_kind in PII_KINDS},
        "n_digits": F.length(_extract_digits(value)),
        "n_groups": F.size(group_lengths),
        "longest_group": F.coalesce(F.array_max(group_lengths), F.lit(0)),
        "shortest_group": F.coalesce(F.array_min(group_lengths), F.lit(0)),
        "has_brackets": value.rlike(r"[\[({][^\[({]*[\])}]"),
        "has_dot": value.contains("."),
        "has_double_colon": value.contains("::"),
        "has_dial_prefix": value.rlike(r"\A\(?[+0]"),
        "has_area_code": value.rlike(r"\A(?:\+?1\W?)?\(?\d{3}\W{1,2}\d{3}\W\d{4}\z"),
        "has_common_domain": value.rlike(
            r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)\z"
        ),
        "has_issuer_prefix": value.rlike(r"\A(?:4|5[1-5]|3[47]|6011)"),
        "has_small_parts": _is_ip(F.translate(value, "[]()", "")),
        "is_date": value.rlike(DATE_PATTERN),
        "passes_luhn": _passes_luhn(value),
        "announced": F.coalesce(
            *[
                F.when(kind == pii_kind, is_preceded_by(CONTEXT_KEYWORDS[pii_kind]))
                for pii_kind in PII_KINDS
            ]
        ),
        "announced_harmless": is_preceded_by(NON_PII_KEYWORDS),
        "continues_before": before.rlike(r"(?:[\w$€#/]|\w[.,-])\z"),
        "continues_after": after.rlike(r"\A(?:\w|[.,:/-]\w)"),
        "has_unit": after.rlike(rf"(?i)\A ?(?:{UNIT_PATTERN})(?![a-z])"),
    }
