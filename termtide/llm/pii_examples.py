"""Synthetic labelled sentences for training the default PII model.

All names, addresses and numbers are randomly generated. A model trained on hand-labelled text from
the target corpus will perform better.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termtide.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    iban_remainder,
    passes_luhn,
)
from termtide.session import local_table

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), H up to four hex
# digits, U an uppercase letter and W a word.
_PII_TEMPLATES = {
    "email": "W@W.com|W.W@W.org|W.##@W#.W.com|Wé@W.fr|W [at] W [dot] net|W(at)W.de|W @ W.com"
    "|W.W{at}W{dot}W{dot}org|W[at]W.es",
    "ip": "O.O.O.O|O[.]O[.]O[.]O|O.O.O[.]O|2001:H:H:H:H:H:H:H|2a0#:H:H::H|fe80::H:H:H:H|2001:H::H",
    "card": "4###############|5###############|4### #### #### ####|5###-####-####-####"
    "|37## ###### #####|4###.####.####.####",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|+1 (###) N##-####|+N# N# #### ####"
    "|0# ## ## ## ##|0#.##.##.##.##|0### #######|0##/########|0## #### ####|+N##########",
    "iban": "UU00 #### #### #### #### ##|UU00##################|UU00 UUUU #### #### #### ##"
    "|UU00 #### #### #### #### #### ###|UU00UUUU##########",
    "ssn": "N##-N#-N###|1##-#N-###N|0N#-N#-N###",
}
# These values are labelled as PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": "################|#### #### #### ####",
    "phone": "N#########|N##-####|N## ### ###|0##########",
    "ssn": "N########|N## N# N###",
}
_NON_PII_TEMPLATES = (
    "20##-0N-1#|1#.0N.20##|0N/1#/19##|19##-20##|20##-0N-2# 1#:3#:0#|1#:4#:2#|N.N##.###,##"
    "|N ### ### €|$N######|N.#########|0.#######|978-#-###-#####-#|978##########|1N###########"
    "|N##.N##.N###.N|#.##.N###.###|UU-#######|UUU-N##-##-####|###-#######-#######|W@#.##.#|W@W"
    "|N @ #.##|UU##UUUU########|UU###########|H:H:H|##:##:##:##:##:##|N N# N## N# N N#|############"
)
_FILLER_WORDS = (
    "the of and to in is that for with on as it by this from please my our your was number at "
    "der die und ist von mit bitte le la et de est pour el los en por un"
).split()


def generate_labelled_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``LABELLED_SCHEMA`` rows, each a sentence with one PII value or hard negative."""
    rng = Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    return local_table(spark, rows, StructType.fromDDL(LABELLED_SCHEMA))


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    category = rng.choices(
        ["personal", "announced", "ambiguous", "harmless"], [8, 2, 3, 7]
    )[0]
    kind = rng.choice(KINDS if category == "personal" else list(_AMBIGUOUS_TEMPLATES))
    templates_by_kind = (
        _PII_TEMPLATES if category == "personal" else _AMBIGUOUS_TEMPLATES
    )
    templates = (
        _NON_PII_TEMPLATES if category == "harmless" else templates_by_kind[kind]
    )
    value = _fill_template(rng.choice(templates.split("|")), rng)
    if category == "personal":
        value = _with_checksum(kind, value)
    is_pii = category in ("personal", "announced")

    prefix_words = [_random_word(rng) for _ in range(rng.randrange(8))]
    if category == "announced" or rng.random() < 0.5:
        keyword = rng.choice(CONTEXT_KEYWORDS[kind if is_pii else "harmless"].split())
        prefix_words.append(
            rng.choice([keyword, keyword.title()]) + rng.choice(["", "", ":"])
        )
        prefix_words.extend(rng.choices(_FILLER_WORDS, k=rng.randrange(4)))
    prefix = "".join(f"{word} " for word in prefix_words)
    suffix = rng.choice(["", "", ".", ",", "!", ")", "\n"])
    suffix += "".join(f" {_random_word(rng)}" for _ in range(rng.randrange(8)))
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return prefix + value + suffix, [span] if is_pii else []


def _random_word(rng: Random) -> str:
    return rng.choice(_FILLER_WORDS) if rng.random() < 0.5 else _fill_template("W", rng)


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(16 ** rng.randint(1, 4)):x}",
        "U": lambda: rng.choice(string.ascii_uppercase),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_checksum(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))[:-1]
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(digits + digit)
        )
    return value
