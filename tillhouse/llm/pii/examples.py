"""Synthetic PII training sentences for when no labelled data is available. All values are fake.

Half are positive examples, where the PII usually follows a cue word. The rest are hard negatives
that resemble PII, such as order numbers, amounts, dates, hashes and times.
"""

from __future__ import annotations

import string
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.pii.candidates import (
    KEY_PREFIXES,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from tillhouse.llm.pii.features import NEGATIVE_CUES, CUES, UNITS
from tillhouse.llm.workers import map_column

# Each placeholder in a template is replaced with a random choice from its values.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "|": string.ascii_uppercase + "234567",
    "&": "alder brook cedar dale elm fern glen heath ivy juniper larch moss".split(),
    "?": "com de edu es fr net org".split(),
    "<": [f"{month:02}" for month in range(1, 13)],
    ">": [str(year) for year in range(1940, 2026)],
}
_DATE_TEMPLATES = ("</</>", "<.<.>", ">-<-<")
_HASH_TEMPLATES = tuple("~" * length for length in (8, 12, 18, 24, 32, 40, 64))

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "& [at] & [dot] ?",
        "&.&(at)&.?",
        "& at & dot ?",
        "&## AT & DOT ?",
        "& @ &.?",
    ),
    "ip": (
        "2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~",
        "2001:db8::~~~~:~~~",
        "fe80::~~~~:~~~:~~~~",
    ),
    "card": ("4###.####.####.####", "4### #### #### ####", "5###-####-####-####"),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "5##-%#-%###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "ES00" + " ####" * 5,
    ),
    "secret": tuple(
        prefix + body for prefix in KEY_PREFIXES for body in ("|" * 16, "*" * 32)
    ),
}
# Formats that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4############",),
    "phone": ("%##%######", "%##-####", "%## ### ###", "0#### ######"),
    "ssn": ("1##%#%###", "3## %# %###"),
    "birth_date": _DATE_TEMPLATES,
    "secret": (*_HASH_TEMPLATES, "*#" * 5, "*#**" * 6, "&&##", "^&####!"),
}
_NON_PII_TEMPLATES = (
    *_DATE_TEMPLATES,
    *_HASH_TEMPLATES,
    ">->",
    "> > >",
    "%######",
    "%########",
    "%#########",
    "%## ### ###",
    "%##.###.###",
    "%#.###.###",
    "%###-####",
    "%##-##-##",
    "978##########",
    "1###############",
    "%### #### #### ####",
    "##:##:##",
    "~~:~~:~~:~~:~~:~~",
    "^^##########",
    "^^^-#####-^",
    "&&##",
    "&-#-&",
    "&_v#_&",
    "*#" * 5,
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    "& at &.&",
    "& at &.?",
    "& at & dot &",
    "## ## ## ##",
    "9##-00-####",
)
_FILLER_WORDS = """about after and as before but der die el en et for from here in is it la le mit not of
on please que see so that the then this to und was we will with you""".split()
_CUE_SEPARATORS = (" ", " ", ": ", " is ", " number ", "=", ' = "')


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans` (start, end, kind), determined by `seed`."""
    seeds = spark.range(n_examples).select(
        F.concat_ws(":", F.lit(seed), "id").alias("seed")
    )
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    return map_column(seeds, "seed", _generate_example_batch, schema)


def _generate_example_batch(seeds: pa.Array) -> list:
    return list(zip(*(_generate_example(Random(seed)) for seed in seeds.to_pylist())))


def _generate_example(rng: Random) -> tuple[str, list[tuple[int, int, str]]]:
    templates = rng.choice((_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, None, None))
    kind = templates and rng.choice(list(templates))
    value = _fill_template(
        rng.choice(templates[kind] if templates else _NON_PII_TEMPLATES), kind, rng
    )

    sample_filler = partial(rng.choices, _FILLER_WORDS)
    prefix = " ".join([*sample_filler(k=rng.randrange(8)), ""])
    suffix = ""
    if templates is _AMBIGUOUS_TEMPLATES or rng.random() < 0.4:
        prefix += rng.choice(CUES[kind] if kind else NEGATIVE_CUES) + rng.choice(
            _CUE_SEPARATORS
        )
        suffix = '"' * prefix.endswith('"')
    elif not kind and rng.random() < 0.2:
        suffix = f" {rng.choice(UNITS)}"
    elif not kind and rng.random() < 0.2:
        # Add a distractor cue in the preceding sentence.
        cue = rng.choice(rng.choice(list(CUES.values())))
        prefix += " ".join([cue, *sample_filler(k=7)]) + ". "
    suffix += rng.choice(("", ".", ",")) + " ".join(
        ["", *sample_filler(k=rng.randrange(8))]
    )
    return prefix + value + suffix, (
        [(len(prefix), len(prefix + value), kind)] if kind else []
    )


def _fill_template(template: str, kind: str | None, rng: Random) -> str:
    """Generate a random value from `template`, with valid check digits for cards and IBANs."""
    value = "".join(rng.choice(_PLACEHOLDERS.get(char, char)) for char in template)
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
