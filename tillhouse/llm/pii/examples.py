"""Synthetic sentences with labelled PII, for training a detector when no labelled text exists.

All values are randomly generated, not taken from real people. PII is mixed with hard negatives
such as dates, amounts and order numbers, some of which differ only in the preceding words.
"""

import json
from random import Random
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.pii.candidates import NEGATIVE_CUES, CUES, KINDS

EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

# Template symbols: # = digit, N = digit 2-9, H = hex digit, W = word, O = octet, L = Luhn digit.
PII_TEMPLATES = {
    "email": (
        "W.W@W.W",
        "Wü@W.W",
        "W@Wé.W",
        "W [at] W [dot] W",
        "W(at)W.W",
        "W at W dot W",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH::H",
        "fe80::HHH:HHHH:HH",
        "2HHH:HHH:H:H:HH:H:HHH:H",
    ),
    "card": (
        "4##############L",
        "5### #### #### ###L",
        "4###.####.####.###L",
        "37##-######-####L",
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "+N# ### #######",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
        ),
        *("0N ## ## ## ##", "0N# #######", "0N## ### ####", "(0N#) #### ####"),
    ),
    "iban": (
        "DE00 #### #### #### #### ##",
        "ES00####################",
        "GB00 ABCD #### #### #### ##",
    ),
    "ssn": ("1##-N#-N###", "4##-N#-N###"),
}
# These count as PII only when preceded by a cue for their kind.
AMBIGUOUS_TEMPLATES = {
    "phone": ("N#########", "0N#########", "N## ### ###"),
    "ssn": ("1##N#N###", "5##N#N###"),
}
NON_PII_TEMPLATES = {
    "date or time": (
        "20##-0N-1#",
        "1#.0N.20##",
        "20##-1#-2# 1#:3#",
        "1#:2#:3#",
        "1#########",
    ),
    "range or list": (
        "19##-20##",
        "N#-N##",
        "N# N# N# N#",
        "N### #### #### #### #### ####",
    ),
    "amount": ("N#.###.###", "N# ### ### ###", "N##.##", "N#.########", "N###", "N#"),
    "code": (
        "978-#-###-#####-#",
        "1############",
        "N###############",
        "N###-####-####-####",
    ),
    "part of a name": (
        "W-N##-###-####",
        "W/N#########",
        "N##-###-####-W",
        "XK##AB########",
    ),
    "technical": (
        "N.#.##",
        "9##.O.O.O",
        "HH:HH:HH:HH:HH:HH",
        "a::b",
        "W@W",
        "HHHHHHHH-####-####",
    ),
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` texts, each labelled with its PII ``spans``."""
    rng = Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(count)])
    rows = F.from_json(F.lit(examples_json), f"array<struct<{EXAMPLES_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _generate_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(3):
        prefix, kind, value = _generate_mention(rng)
        n_filler_words = 0 if kind and rng.random() < 0.15 else rng.randint(6, 8)
        text += (
            "".join(f"{_generate_word(rng)} " for _ in range(n_filler_words)) + prefix
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice((" ", " ", ", ", ". ", "\n", " " if kind else " € "))
    return {"text": text, "spans": spans}


def _generate_mention(rng: Random) -> tuple[str, str | None, str]:
    """Return a random ``(prefix, kind, value)``, where ``kind`` is None if the value is not PII."""

    def generate_prefix(cues: str, probability: float) -> str:
        separator = rng.choice((": ", " ", ". ", f" {_generate_word(rng)} "))
        return (
            rng.choice(cues.split("|")) + separator
            if rng.random() < probability
            else ""
        )

    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice((*KINDS, "phone"))
        return (
            generate_prefix(CUES[kind], 0.5),
            kind,
            _generate_value(rng.choice(PII_TEMPLATES[kind]), rng),
        )
    if draw < 0.6:
        kind = rng.choice(tuple(AMBIGUOUS_TEMPLATES))
        value = _generate_value(rng.choice(AMBIGUOUS_TEMPLATES[kind]), rng)
        if draw < 0.5:
            return generate_prefix(CUES[kind], 1), kind, value
        return generate_prefix(NEGATIVE_CUES, 0.5), None, value
    mixed_cues = "|".join((NEGATIVE_CUES, rng.choice(tuple(CUES.values()))))
    templates = rng.choice(tuple(NON_PII_TEMPLATES.values()))
    return (
        generate_prefix(mixed_cues, 0.4),
        None,
        _generate_value(rng.choice(templates), rng),
    )


def _generate_value(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice(digits[2:]),
        "H": lambda: f"{rng.randrange(16):x}",
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: _generate_word(rng),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if template.endswith("L"):
        reversed_digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(
            sum(divmod(digit * (2 - i % 2), 10))
            for i, digit in enumerate(reversed_digits)
        )
        return f"{value[:-1]}{-total % 10}"
    if template in PII_TEMPLATES["iban"]:
        number = int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
