"""High-recall candidate generation and feature extraction for PII spans.

Everything is a per-row column expression and runs in near-linear time in the text length.
"""

from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

_CANDIDATES_SCHEMA = """array<struct<
    kind string, base boolean, start int, end int, value string, before string, after string
>>"""
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for one kind of PII, run only on texts that pass the ``sign`` prefilter.

    Every match of ``pattern`` also contains a match of ``sign``. A match of a ``base`` pattern that
    passes validation for its kind is PII regardless of context.
    """

    kind: str
    sign: str
    pattern: str
    base: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_DIGIT = "[0-9]"
_NUMBER_START = r"(?=[0-9+(])(?<![0-9+])"
_NUMBER_END = "(?![0-9])"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidatePattern(
        "email",
        r"[@\[(]",
        rf"{_EMAIL_LOCAL_PART}{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})*+",
    ),
    CandidatePattern(
        "email",
        " dot ",
        rf"{_EMAIL_LOCAL_PART} at {_DOMAIN_LABEL}(?: dot {_DOMAIN_LABEL})++",
    ),
    CandidatePattern(
        "ip", ":", r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
    ),
    CandidatePattern(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True
    ),
    CandidatePattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidatePattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    *(
        CandidatePattern(kind, _DIGIT, _NUMBER_START + pattern + _NUMBER_END)
        for kind, pattern in (
            ("ip", r"[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}"),
            ("card", r"[0-9]{13,19}"),
            (
                "card",
                r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
            ),
            (
                "phone",
                r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
            ),
            ("phone", r"(?:\([0-9]{2,5}\) ?)?[0-9]{2,5}(?:[ .-][0-9]{2,8}){1,4}"),
            ("phone", r"[0-9]{9,12}"),
            ("ssn", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        )
    ),
    CandidatePattern(
        "iban", _DIGIT, r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
)

# Context keywords that tend to precede each kind of PII, or non-PII numbers, in English,
# German, French and Spanish.
CUES = {
    "email": "mail|write|contact|kontakt|courriel|correo",
    "ip": "ip|host|client|server|address|adresse|dirección",
    "card": "card|visa|master|amex|credit|kredit|karte|carte|tarjeta",
    "phone": "tel|tél|phone|call|mobil|móvil|cell|fax|ruf|appel|llam",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security|taxpayer",
}
NEGATIVE_CUES = (
    "order|invoice|tracking|serial|part|isbn|version|build|ticket|ref|sku|total|timestamp|"
    "bestell|rechnung|commande|facture|pedido|factura"
)


def candidates(text: Column) -> Column:
    """Return all pattern matches with their code point offsets and context. Matches may overlap."""
    empty = F.array().cast(_CANDIDATES_SCHEMA)
    return F.concat(
        *(
            F.when(
                text.rlike(prefilter), F.concat(*(_matches(text, p) for p in patterns))
            ).otherwise(empty)
            for prefilter, patterns in groupby(CANDIDATE_PATTERNS, attrgetter("sign"))
        )
    )


def _matches(text: Column, spec: CandidatePattern) -> Column:
    """Find one pattern's matches, deriving offsets from a prefix sum of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i])
            return F.struct(
                F.lit(spec.kind),
                F.lit(spec.base),
                end - F.length(matches[i]),
                end,
                matches[i],
                F.substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS),
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(strides, add), build_candidate).cast(
            _CANDIDATES_SCHEMA
        )

    def locate_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, spec.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_CANDIDATES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(spec.pattern), 0), locate_if_matched)


def is_well_formed(candidate: Column) -> Column:
    """Return whether the value passes its kind's validation, such as range, length or checksum."""
    kind = candidate["kind"]
    value = candidate["value"]
    digits = _extract_digits(value)
    octets = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    in_range = F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )
    return (
        F.when(kind == "email", value.rlike(rf"(?:{_AT}| at ).*(?:\.|dot)"))
        .when(
            value.contains(":"),
            value.contains("::") | (_count_matches(value, ":") == 7),
        )
        .when(kind == "ip", in_range)
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "iban", _passes_mod_97(F.replace(value, F.lit(" "))))
        .otherwise(digits.rlike("^(?!000|666|9)...(?!00)..(?!0000)"))
    )


def features(candidate: Column) -> Column:
    """Encode a candidate's format and context as an array of small integer features."""
    kind = candidate["kind"]
    value = candidate["value"]
    after = candidate["after"]
    before = F.lower(candidate["before"])
    cue_matches = (
        F.when(kind == name, before.rlike(rf"(?U)\b(?:{cue})"))
        for name, cue in CUES.items()
    )
    feature_cols = [
        *(kind == name for name in KINDS),
        is_well_formed(candidate),
        F.least(F.length(value), F.lit(40)),
        F.least(F.length(_extract_digits(value)), F.lit(24)),
        *(
            F.least(_count_matches(value, sep), F.lit(8))
            for sep in (" ", r"\.", "-", ":", r"[\[(]")
        ),
        *(value.rlike(prefix) for prefix in (r"^\+", r"^\(?0", "^[3-6]")),
        value.rlike(r"(?<![0-9])[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
        value.rlike(
            r"^(?:19|20)[0-9]{2}[ .-]|[ .-](?:19|20)[0-9]{2}(?: [0-9]{2})?$"
        ),  # A date.
        value.rlike(r"^[0-9]{1,3}(?:[ .][0-9]{3})++$|^[0-9]++\.[0-9]++$"),  # An amount.
        F.coalesce(*cue_matches),
        before.rlike(rf"(?U)\b(?:{NEGATIVE_CUES})"),
        before.rlike("[$€£#] ?$")
        | after.rlike(r"^ ?(?:[$€£%]|(?:EUR|USD|km|kg|ms|bytes)\b)"),
        before.rlike(r"[\p{L}\p{N}][-./_=]?$"),  # A suffix of a longer token.
        after.rlike(r"^[-./_:]?[\p{L}\p{N}]"),
        before.rlike(r"[0-9)] $"),  # Part of a sequence of numbers.
        after.rlike("^ [0-9]"),
    ]
    return F.array(*(feature.cast("int") for feature in feature_cols))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN: move the first four characters last, map A-Z to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rearranged = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1
