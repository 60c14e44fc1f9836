"""Synthetic annotated texts for training the span model when no annotated documents are available.

All values are randomly generated, not taken from real people. Each text has a few values separated by
filler words: PII, often preceded by a cue word, and hard negatives with a similar format.
"""

import string
from collections.abc import Callable, Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterbook.llm.pii.candidates import (
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from meterbook.sources.scratch import materialize

NUM_SYNTHETIC_EXAMPLES = 4000

# Template placeholders: each expands to a random character from its alphabet, and ~ expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


def _with_luhn_digit(value: str) -> str:
    return f"{value[:-1]}{-luhn_remainder(extract_digits(value)[:-1] + '0') % 10}"


def _with_iban_digits(value: str) -> str:
    return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"


class _ValueTemplate(NamedTuple):
    """A template for synthetic values: their PII type (None for non-PII), cue words and formats."""

    kind: str | None
    cues: str
    shapes: str
    cue_rate: float = 0.5
    finish: Callable[[str], str] = str


_EMAIL_CUES = "email|e-mail|mail to|contact|write to|courriel|correo"
_HOST_CUES = "ip|ip address|host|client|login from|server|adresse"
_CARD_CUES = (
    "card|card number|credit card|visa|mastercard|carte|karte|kreditkarte|tarjeta"
)
_PHONE_CUES = (
    "phone|tel|call|call me at|mobile|fax|phone number|téléphone|telefon|teléfono"
)
_SECRET_CUES = (
    "token|api key|api_key|secret|access_token|bearer|auth token|client_secret"
)
_ORDER_CUES = "order|order number|invoice|tracking|serial|ticket|part|sku|commande|rechnung|bestellung|pedido"

# Contact details that the base rules detect. Their presence marks a text as a personal record.
_RECORD_FIELD_TEMPLATES = (
    _ValueTemplate("email", _EMAIL_CUES, "~@~.example|~.##@~#.example.org"),
    _ValueTemplate("ip", _HOST_CUES, "1##.##.1##.#|##.1##.#.##"),
    _ValueTemplate(
        "phone", _PHONE_CUES, "+# (###) ###-####|+## ## #### ####|+###########"
    ),
)

# In a personal record, a long number without a cue is labelled as a card number, even if it fails the Luhn check.
_BARE_NUMBER_FORMAT = "################"

_PII_TEMPLATES = (
    _ValueTemplate(
        "email",
        _EMAIL_CUES,
        "~ [at] ~ [dot] example|~(at)~.example|~ at ~ dot example|~ @ ~.example|~é@~ü.example",
    ),
    _ValueTemplate(
        "ip",
        _HOST_CUES,
        "1##[.]##[.]#[.]1##|2001:db8::%%%%:%%|fe80::%%%:%%%%:%%%%|2%%%:%%%%:%%:%%%%:%:%%%%:%%%:%%%%",
    ),
    _ValueTemplate(
        "card",
        _CARD_CUES,
        "4###.####.####.####|5###.####.####.####|4###############",
        finish=_with_luhn_digit,
    ),
    _ValueTemplate(
        "card", _CARD_CUES, "4### #### #### ####|5###-####-####-####|37## ###### #####"
    ),
    _ValueTemplate("card", _CARD_CUES, "################|###############", cue_rate=1),
    _ValueTemplate(
        "phone",
        _PHONE_CUES,
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0### #######|0## #### ####",
    ),
    _ValueTemplate(
        "phone", _PHONE_CUES, "##########|###-####|### ### ###|0##/#######", cue_rate=1
    ),
    _ValueTemplate(
        "account",
        "iban|account|konto|compte|cuenta",
        "DE00 #### #### #### #### ##|GB00^^^^##############|"
        "FR00 #### #### #### #### #### ###|GB00 ^^^^ #### #### #### ##",
        finish=_with_iban_digits,
    ),
    _ValueTemplate(
        "account", "ssn|social security number|tax id|passport", "###-##-####"
    ),
    _ValueTemplate(
        "account",
        "ssn|social security number|tax id|passport",
        "#########|### ## ####",
        cue_rate=1,
    ),
    _ValueTemplate(
        "secret",
        _SECRET_CUES,
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}|{'*' * 24}|{'*' * 43}=",
        cue_rate=1,
    ),
    _ValueTemplate("secret", _SECRET_CUES, f"~_{'*' * 36}|~-{'*' * 32}"),
    _ValueTemplate(
        "secret",
        "password:|passwd =|pwd:|passwort:|contraseña:|mot de passe:",
        "~##|**********|~!~#",
        cue_rate=1,
    ),
)

_NON_PII_TEMPLATES = (
    _ValueTemplate(
        None,
        _ORDER_CUES,
        "################|##########|#########|###-#######|^^##########^^",
        cue_rate=1,
    ),
    _ValueTemplate(
        None, "isbn|ean|doi", "978-#-##-######-#|978##########|10.####/~.######"
    ),
    _ValueTemplate(
        None,
        "on|date|since|updated|le|am",
        "20##-0#-1#|1#.0#.19##|0#/1#/20##|20##-0#-2# 1#:3#:4#|19##-20##|1#:2#:5#",
    ),
    _ValueTemplate(
        None,
        "total|price|population|about|prix",
        "# ### ###|##.###.###|#######.##|#.#########|#######|## ## ### #",
    ),
    _ValueTemplate(None, "timestamp|time|epoch", "1#########|1############"),
    _ValueTemplate(
        None,
        "version|release|build|section",
        "#.##.3##.#|##.#.####.###|#.#.#.4##|#.#.#-~#",
    ),
    _ValueTemplate(
        None,
        "commit|sha|checksum|hash|digest|revision|etag",
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}",
        cue_rate=0.6,
    ),
    _ValueTemplate(None, "uuid|request|trace", "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%"),
    _ValueTemplate(
        None,
        "see|file|path",
        "https://~.example/~/####/~-~|/~/~#/~_~/~.txt|~_~_20##_~_v#|www.~.example/~?~=~",
    ),
    _ValueTemplate(
        None,
        "name:|type =|note:|color:|status:|title:|size =|width:|value =|~:|~ =",
        "~~|~_~|~.~(#)|######|~#",
        1,
    ),
    _ValueTemplate(
        None, "", f"{_BARE_NUMBER_FORMAT}|#########|##########|###########", cue_rate=0
    ),
)


def _random_word(rng: Random, vowels: str = "aeiou") -> str:
    return "".join(
        rng.choice("bcdfghlmnprst") + rng.choice(vowels)
        for _ in range(rng.randint(1, 4))
    )


def _fill_template(patterns: str, rng: Random) -> str:
    pattern = rng.choice(patterns.split("|"))
    return "".join(
        _random_word(rng) if char == "~" else rng.choice(_ALPHABETS.get(char, char))
        for char in pattern
    )


def example(seed: int) -> tuple[str, list[Span]]:
    """Generate one synthetic text and its PII spans, deterministically for a given seed."""
    rng = Random(seed)
    if rng.random() < 0.35:
        bare_card = _ValueTemplate("card", "", _BARE_NUMBER_FORMAT, cue_rate=0)
        template_pool = (
            *_PII_TEMPLATES,
            *_NON_PII_TEMPLATES[:-1],
            *_RECORD_FIELD_TEMPLATES,
            *[bare_card] * 4,
        )
        templates = rng.sample(
            [rng.choice(_RECORD_FIELD_TEMPLATES), *rng.choices(template_pool, k=3)], 4
        )
    else:
        templates = rng.choices(
            (*_PII_TEMPLATES, *_NON_PII_TEMPLATES, *_NON_PII_TEMPLATES), k=3
        )

    text, spans = "", []
    for template in templates:
        value = template.finish(_fill_template(template.shapes, rng))
        prefix = ""
        quote = rng.choice(["", "", "", '"', "'"])
        if rng.random() < template.cue_rate:
            cue = _fill_template(template.cues, rng)
            prefix = cue + (
                " "
                if cue[-1] in ":="
                else rng.choice([" ", " ", ": ", " = ", "=", " is "])
            )
        prefix = (
            "".join(
                f"{_random_word(rng, 'aeiouéü')} " for _ in range(rng.randint(0, 5))
            )
            + prefix
            + quote
        )
        if rng.random() < 0.1 and template.kind != "email":
            prefix, value = prefix.upper(), value.upper()
        if template.kind:
            spans.append(
                Span(template.kind, len(text + prefix), len(text + prefix + value))
            )
        text += (
            prefix
            + value
            + quote
            + rng.choice([" ", " ", " ", ", ", ". ", "! ", " | ", "\n"])
        )
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = NUM_SYNTHETIC_EXAMPLES, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of (text, spans) as input for :func:`meterbook.llm.pii.model.train_span_model`."""
    spans_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(example, batch.column("id").to_pylist()))
            yield pa.record_batch({"text": texts, "spans": pa.array(spans, spans_type)})

    seeds = spark.range(first_seed, first_seed + count)
    examples = seeds.mapInArrow(
        generate_batches,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    # Materialize, because two Python operators in one task start a second worker per core that never exits.
    return materialize(examples)
