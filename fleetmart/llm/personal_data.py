"""Finding personal data, with built-in SQL functions only and without a shuffle.

Regular expressions propose spans, validators confirm them, and words nearby move their score.
The patterns are possessive, or start only where a run of their characters starts. They match what
their plain forms match, but in linear time and without recursion, however long the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from fleetmart.llm.documents import text_or_empty

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.3
_MARK, _STAND_IN = "\x01", "\x02"
# The characters of an IBAN, and the countries that have registered that length under ISO 13616.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiType:
    """One kind of personal data.

    ``supporting`` and ``contrary`` are patterns of context words. A confirmed span of a kind that is
    ``always`` reported stays whatever its score. ``clue`` is a cheap pattern that any text with a
    match contains.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    contrary: str
    always: bool = False
    clue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(substring(digits, -place, 1)) - ord("0")
        return total + when(place % 2 == 1, digit).when(digit < 5, digit * 2).otherwise(
            digit * 2 - 9
        )

    return aggregate(sequence(lit(1), F.length(digits)), lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 modulo 97 once its first four characters are moved to the end."""

    def add(remainder: Column, place: Column) -> Column:
        value = conv(
            substring(account, (place + 3) % F.length(account) + 1, 1), 36, 10
        ).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(sequence(lit(1), F.length(account)), lit(0), add) == 1


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return _let(
        _digits(match),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return _let(
        replace(match, lit(" ")),
        lambda code: F.length(code).between(15, 34) & passes_mod_97(code),
    )


def _iban_pattern() -> str:
    """An IBAN, packed or in fours. Its country's length keeps out a word or amount that looks like one more group."""
    known = (
        f"(?:{lands})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, lands in _IBAN_LENGTHS.items()
    )
    other = r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


PII_TYPES = (
    PiiType(
        "email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda match: lit(True),
        score=0.8,
        supporting="e-?mail|mailto|contact|write|reach",
        contrary="git|ssh|scp",
        always=True,
        clue="@",
    ),
    PiiType(
        "ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=_is_ipv4_address,
        score=0.6,
        supporting="ip|ipv4|address|host|client|server|login",
        contrary="version|release|build|section",
        always=True,
    ),
    PiiType(
        "card",
        pattern=r"[0-9](?:[\x20-]?[0-9]){12,}+",
        confirm=_is_card,
        score=0.65,
        supporting="card|credit|debit|visa|mastercard|amex|cvv|expires",
        contrary="isbn|order|tracking|serial",
        always=True,
    ),
    PiiType(
        "phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=_is_phone,
        score=0.6,
        supporting="phone|telephone|tel|mobile|cell|call|fax",
        contrary="total|sum|balance",
        always=True,
    ),
    PiiType(
        "iban",
        pattern=_iban_pattern(),
        confirm=_is_iban,
        score=0.7,
        supporting="iban|account|bank|transfer|bic",
        contrary="token|hash|checksum|serial",
    ),
    PiiType(
        "ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=_is_valid_ssn,
        score=0.3,
        supporting="ssn|social security|taxpayer",
        contrary="order|part|serial",
    ),
    PiiType(
        "local_phone",
        pattern=r"(?<![0-9(+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        confirm=_is_phone,
        score=0.3,
        supporting="phone|telephone|tel|mobile|cell|call|fax",
        contrary="order|part|serial",
    ),
)


def find_personal_data(
    documents: DataFrame, kinds: Sequence[PiiType] = PII_TYPES, min_score: float = 0.5
) -> DataFrame:
    """Add ``spans``: an array of (``kind``, ``start``, ``end``, ``score``), by kind and then by start.

    Positions count code points from 0, and the end is exclusive. The matches of one kind are the
    leftmost that do not overlap; one that fails its validator is dropped, and no part of it is
    tried again. A null or empty text has no spans, and every row is judged on its own.
    """
    text = text_or_empty()
    clues = sorted({kind.clue for kind in kinds})

    def all_spans(has_clue: Column) -> Column:
        searched = (
            when(has_clue[clues.index(kind.clue)], _find_spans(text, kind, min_score))
            for kind in kinds
        )
        return concat(*(spans.otherwise(array()) for spans in searched))

    return documents.withColumn(
        "spans", _let(array(*map(text.rlike, clues)), all_spans)
    )


def _find_spans(text: Column, kind: PiiType, min_score: float) -> Column:
    """Cut the text into parts that are gap and match by turns; their lengths give the positions."""

    def span(parts: Column, ends: Column, at: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            ends[at - 1].alias("start"),
            ends[at].alias("end"),
            _score_match(kind, parts[at - 1], parts[at + 1]).alias("score"),
        )

    def confirmed(parts: Column) -> Column:
        places = F.filter(
            sequence(lit(0), size(parts) - 1),
            lambda at: (at % 2 == 1) & kind.confirm(parts[at]),
        )
        ends = _let(transform(parts, lambda part: F.length(part)), _prefix_sums)
        return _let(
            ends, lambda ends: transform(places, lambda at: span(parts, ends, at))
        )

    marked = regexp_replace(
        replace(text, lit(_MARK), lit(_STAND_IN)), kind.pattern, f"{_MARK}$0{_MARK}"
    )
    spans = _let(split(marked, _MARK), confirmed)
    return (
        spans
        if kind.always
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _score_match(kind: PiiType, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CONTEXT_BEFORE)), left(after, lit(_CONTEXT_AFTER))
    )
    support, doubt = (
        context.rlike(rf"(?i)\b({words})\b").cast("int")
        for words in (kind.supporting, kind.contrary)
    )
    return greatest(
        lit(0.0),
        least(lit(1.0), F.round(kind.score + _SUPPORT * support - _DOUBT * doubt, 2)),
    )


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _prefix_sums(values: Column) -> Column:
    """Prefix sums by doubling the reach, since appending to an array copies it."""

    def widen(sums: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            sums, lambda value, at: value + coalesce(get(sums, at - reach), lit(0))
        )

    return aggregate(sequence(lit(0), log2(size(values)).cast("int")), values, widen)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
