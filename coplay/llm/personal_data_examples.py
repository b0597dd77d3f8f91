"""Synthetic labelled sentences for training the PII model when no labelled data is available.

All values are generated from templates: ``#`` is a random digit, ``^`` a digit from 2 to 9, ``%`` a number
up to 255, ``&`` a hexadecimal group, ``*`` a word, ``!`` the Luhn check digit and ``?`` an invalid check digit.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.functions.expressions import nested_literal

EXAMPLES_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"

# Phrases that precede a value of each PII kind. The None key is for non-PII values.
PREFIX_PHRASES = {
    "email": (
        "email:",
        "e-mail me:",
        "write to",
        "contact",
        "reach me via",
        "courriel :",
        "correo",
    ),
    "ip": (
        "IP",
        "client address",
        "logged in from",
        "host:",
        "server at",
        "Adresse",
        "dirección IP",
    ),
    "card": (
        "card number:",
        "Visa",
        "my credit card is",
        "Mastercard no.",
        "carte",
        "tarjeta",
        "Kreditkarte",
    ),
    "phone": (
        "phone:",
        "Tel.",
        "call me on",
        "mobile",
        "fax number is",
        "Telefon",
        "téléphone :",
        "móvil",
    ),
    None: (
        "order no.",
        "invoice",
        "ISBN",
        "serial number",
        "version",
        "tracking id:",
        "ref",
        "total",
        "visit",
    ),
}


@dataclass(frozen=True)
class TemplateGroup:
    """Templates for one PII kind, or for hard negatives, and the probability of adding a prefix phrase."""

    kind: str | None
    lead_share: float
    formats: tuple[str, ...]


_PLAIN_NUMBER_TEMPLATES = (
    "^#########",
    "^##########",
    "^##-####",
    "^## ### ###",
    "^### ####",
)
_INVALID_CARD_TEMPLATES = (
    "4##############?",
    "5### #### #### ###?",
    "4###-####-####-###?",
    "^##############?",
)
TEMPLATE_GROUPS = (
    TemplateGroup(
        "email",
        0.3,
        ("*@*.com", "*.*@*.*.org", "*é*@*.fr", "*@*ü*.de", "* @ *.net", "*.##@*.*"),
    ),
    TemplateGroup(
        "email",
        0.3,
        (
            "* [at] * [dot] com",
            "*(at)*.de",
            "*{at}*{dot}*",
            "* at * dot org",
            "*[at]*.*",
        ),
    ),
    TemplateGroup(
        "ip", 0.3, ("%.%.%.%", "%[.]%[.]%[.]%", "%.%.%[.]%", "%(.)%(.)%(.)%")
    ),
    TemplateGroup(
        "ip",
        0.3,
        (
            "2001:&:&:&:&:&:&:&",
            "2001:&::&",
            "fe80::&:&",
            "&:&:&::&",
            "&:&::&:&:&",
            "&:&::&:&:&:&",
        ),
    ),
    TemplateGroup(
        "card",
        0.3,
        (
            "4##############!",
            "51## #### #### ###!",
            "4###.####.####.###!",
            "37############!",
        ),
    ),
    TemplateGroup(
        "card",
        0.3,
        ("55##/####/####/###!", "4### - #### - #### - ###!", "4###  ####  ####  ###!"),
    ),
    TemplateGroup("card", 1.0, (*_INVALID_CARD_TEMPLATES, "4###########!")),
    TemplateGroup(
        "phone",
        0.3,
        (
            "(^##) ###-####",
            "^##-###-####",
            "^##.###.####",
            "+1 (^##) ###-####",
            "1-^##-###-####",
        ),
    ),
    TemplateGroup(
        "phone",
        0.3,
        (
            "0^ ## ## ## ##",
            "0^## #######",
            "0^# #### ####",
            "(+^#) ### ### ###",
            "+^# ##/#######",
        ),
    ),
    TemplateGroup("phone", 1.0, _PLAIN_NUMBER_TEMPLATES),
    TemplateGroup(None, 0.4, _PLAIN_NUMBER_TEMPLATES),
    TemplateGroup(
        None,
        0.3,
        (
            *_INVALID_CARD_TEMPLATES,
            "###############?",
            "1############",
            "##################",
        ),
    ),
    TemplateGroup(
        None,
        0.2,
        (
            "20##-0^-1#",
            "1#.0^.19##",
            "0^/2#/20##",
            "19##-20##",
            "20##-0^-2# 1#:3#:0#",
            "1#:2#:4#",
        ),
    ),
    TemplateGroup(
        None,
        0.4,
        (
            "978-#-###-#####-#",
            "^.#.####.###",
            "^##.^##.9##.^##",
            "^.#######",
            "#####-####",
        ),
    ),
    TemplateGroup(
        None,
        0.2,
        (
            "^ ### ### EUR",
            "^.###.### people",
            "$^######.##",
            "## ## ## ## ##",
            "^### ^### ^###",
        ),
    ),
    TemplateGroup(
        None,
        0.2,
        (
            "* at *.com",
            "* at * dot *",
            "* @ ^.##",
            "*::&",
            "*/^#########/*",
            "0.########",
        ),
    ),
    TemplateGroup(
        None,
        0.1,
        ("+1 (^##) ##-##### ###############?", "+^# (##) ####-#### ##################"),
    ),
    TemplateGroup(None, 1.0, ("^##-###-####", "0#########", "0^##-#######")),
)


def generate_labeled_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans``, with one PII value or hard negative among random words per row."""
    rng = random.Random(seed)
    examples = [
        _generate_example(rng.choice(TEMPLATE_GROUPS), rng) for _ in range(n_examples)
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(examples, EXAMPLES_SCHEMA))
    )


def _generate_example(group: TemplateGroup, rng: random.Random) -> dict:
    words = [_random_word(rng) for _ in range(rng.randrange(5))]
    if rng.random() < group.lead_share:
        words.append(rng.choice(PREFIX_PHRASES[group.kind]))
    prefix = "".join(f"{word} " for word in words)
    value = _fill_template(rng.choice(group.formats), rng)
    suffix = rng.choice(
        ("", ".", ",", "!", ")", "", "")
    ) + f" {_random_word(rng)}" * rng.randrange(2)
    span = {"kind": group.kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if group.kind else []}


def _fill_template(template: str, rng: random.Random) -> str:
    value = ""
    placeholders = {
        "#": lambda: rng.randrange(10),
        "^": lambda: rng.randrange(2, 10),
        "%": lambda: rng.randrange(256),
        "&": lambda: f"{rng.randrange(1 << 16):x}",
        "*": lambda: _random_word(rng),
        "!": lambda: _luhn_check_digit(value),
        "?": lambda: (_luhn_check_digit(value) + rng.randrange(1, 10)) % 10,
    }
    for char in template:
        value += str(placeholders[char]()) if char in placeholders else char
    return value


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10)))


def _luhn_check_digit(number: str) -> int:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )
