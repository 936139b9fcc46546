"""DuckDB spellings of the column expressions.

Each package's ``sql`` module states, in plain DuckDB SQL over the input tables, what its queries
have to return. The tests compare the two; the jobs themselves never use it.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def quantity(text: str) -> str:
    return f"try_cast(regexp_extract({trimmed(text)}, '^[+-]?[0-9]+$') AS INTEGER)"


def price(text: str) -> str:
    number = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"
    return f"try_cast(regexp_extract({trimmed(text)}, {number}) AS DECIMAL(18, 4))"


def parse_customer_number(text: str) -> str:
    whole = rf"regexp_extract({trimmed(text)}, '^([0-9]{{1,18}})(\.[0-9]*)?$', 1)"
    return f"try_cast({whole} AS BIGINT)::VARCHAR"


def parse_export_time(text: str) -> str:
    value = trimmed(text)
    return rf"""CASE
        WHEN regexp_matches({value}, '^0000-|/0000 ') THEN NULL
        WHEN regexp_full_match({value}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_strptime({value}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({value}, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):\d\d')
            THEN try_strptime({value}, '%m/%d/%Y %H:%M')
    END"""


def month(time: str) -> str:
    return f"date_trunc('month', {time})::DATE"


def total(values: str) -> str:
    return f"coalesce(sum({values}), 0)::DECIMAL(28, 2)"


REVENUE_TOTALS = ", ".join(
    f"{total(name)} AS {name}"
    for name in ("revenue_bruto", "revenue_devolucion", "revenue_neto")
)


def ratio(dividend: str, divisor: str, precision: int = 28, scale: int = 2) -> str:
    """The quotient with halves going away from zero, in integers since DuckDB divides in floats."""
    top = f"(({dividend}) * 100)::HUGEINT"
    bottom = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    steps = f"(2 * abs({top}) * {10**scale} + abs({bottom})) // (2 * abs({bottom}))"
    signed = f"(sign({top}) * sign({bottom}) * ({steps}))::DECIMAL(32, 0)"
    return f"({signed} * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def percentage(part: str, whole: str) -> str:
    return ratio(f"100 * ({part})", whole)
