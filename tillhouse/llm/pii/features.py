"""Format and context features for classifying PII candidates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.pii.candidates import PII_KINDS

# Context window size on each side of a candidate, in code points.
CONTEXT_CHARS = 48

# Cue words that typically precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("contact", "correo", "courriel", "e-mail", "email", "mail", "write to"),
    "ip": ("address", "client", "host", "ip", "ipv6", "login from"),
    "card": (
        "card",
        "carte",
        "credit card",
        "kreditkarte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("social security", "social security number", "ssn", "tax id", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer to"),
    "birth_date": (
        "birthday",
        "born",
        "born on",
        "date of birth",
        "dob",
        "geboren",
        "naissance",
    ),
    "secret": (
        "api_key",
        "bearer",
        "key",
        "passwd",
        "password",
        "passwort",
        "secret",
        "token",
    ),
}
# Cue words that typically precede non-PII numbers and identifiers.
NEGATIVE_CUES = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "item",
    "model",
    "order",
    "page",
    "part",
    "published",
    "ref",
    "release",
    "serial",
    "sha",
    "sku",
    "ticket",
    "total",
    "tracking",
    "version",
)
UNITS = (
    "bytes",
    "copies",
    "dollars",
    "eur",
    "kg",
    "km",
    "people",
    "units",
    "usd",
    "views",
)


def feature_vector() -> Column:
    """Build a feature array of doubles from `kind`, `value`, `checks_out`, `before` and `after`."""
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")

    def count_matches(pattern: str, text: Column = value) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def get_cue_distance(cues: tuple[str, ...]) -> Column:
        """Return the code point distance from the last cue, or `2 * CONTEXT_CHARS` if absent."""
        pattern = rf"(?s)^.*(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})"
        distance = F.length(F.regexp_replace(before, pattern, ""))
        return F.when(before.rlike(pattern), distance).otherwise(2 * CONTEXT_CHARS)

    length = F.length(value)
    cue_distance = F.coalesce(
        *(
            F.when(F.col("kind") == kind, get_cue_distance(CUES[kind]))
            for kind in PII_KINDS
        )
    )
    format_features = [
        *(F.col("kind") == kind for kind in PII_KINDS),
        F.col("checks_out"),
        length,
        count_matches("[0-9]"),
        count_matches("[0-9]+"),
        count_matches("[A-Z]") / length,
        count_matches("[a-z]") / length,
        count_matches("[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]") / length,
        *(
            count_matches(pattern)
            for pattern in (" ", "-", r"\.", "@", r"[(\[{]", r"(?i)\bdot\b")
        ),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(value, "(?<![0-9])[0-9]*+$", 0)),
        value.rlike("^[0-9a-f]+$"),
        value.rlike(r"^\(?0"),
        value.rlike("^(19|20)[0-9]{2}[^0-9]"),
        value.rlike(r"(?i)\b(com|de|edu|es|fr|gov|io|net|org|uk)$"),
    ]
    context_features = [
        cue_distance,
        get_cue_distance(NEGATIVE_CUES),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike("[$€£#/.,-]$"),
        after.rlike("^[.,/:-]? ?[0-9]"),
        after.rlike(rf"^ ?(%|({'|'.join(UNITS)})\b)"),
    ]
    return F.array(
        [feature.cast("double") for feature in format_features + context_features]
    )
