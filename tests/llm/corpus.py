"""Helpers for building small test corpora. All texts are synthetic."""

import random

from meterbook.functions.names import quoted
from meterbook.operators.bounded import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = """
    row key count score lang_pred fingerprint group text_hash component_id hits item_ids n_hit n_words removed
    spans size weight target copies copy before range offset rule verdict host position kind _word _bits
""".split()

# Names with special characters that Spark parses as syntax unless quoted.
SPECIAL_CHAR_COLUMN_NAMES = ["row.text", "meta.score", "back`tick", "two words"]

SYLLABLES = {
    "en": "th e an ing er sh wh ou ly ed".split(),
    "de": "sch ung keit ü ä ei ch pf tz ver".split(),
    "ru": "на ов ст ии ще ж ы ко я по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Éß 中文 😀 \x00\xa0nbsp",
    "12 34 -- !!",
    "a\x0bb\x0cc\rd\x1ce",
]


def generate_text(seed, num_words, language="en"):
    """Generate a reproducible text of `num_words` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add a constant column for each conflicting or special-character column name."""
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS {quoted(name)}"
            for name in CONFLICTING_COLUMN_NAMES + SPECIAL_CHAR_COLUMN_NAMES
        ],
    )
