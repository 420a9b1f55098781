"""Detect and mask personal data (PII) using only Spark SQL.

Candidate spans are matched by regex, validated on their digits, and scored using nearby context
words. The patterns use possessive quantifiers and only match from the start of a run of their
characters, which avoids stack overflows and quadratic time on very long runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, let, lit
from ledgerloom.llm.frames import TEXT, prefix_scan
from ledgerloom.llm.spans import KIND_MARKER, replace_spans

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``check`` is a SQL predicate over ``candidate`` and its ``digits``. ``clue`` is a short prefilter
    pattern that every match contains. A nearby context word from ``supports`` raises the ``score``,
    and one from ``doubts`` lowers it. A ``core`` recognizer reports all valid spans regardless of score.
    """

    kind: str
    pattern: str
    score: float
    supports: str
    doubts: str
    check: str = "true"
    clue: str = "[0-9]"
    core: bool = False


def _check_with_length_bounds(
    value: str, min_length: int, max_length: int, check: str
) -> str:
    return f"IF(length({value}) BETWEEN {min_length} AND {max_length}, {check}, false)"


def _digit_sum(term: str) -> str:
    """Build SQL that sums ``term`` over each ``digit`` and its ``place`` (zero-based, from the right)."""
    digits = "transform(sequence(1, length(digits)), back -> ascii(substr(digits, -back, 1)) - 48)"
    return f"aggregate(transform({digits}, (digit, place) -> {term}), 0, (total, term) -> total + term)"


LUHN = f"{_digit_sum('IF(place % 2 = 0, digit, 2 * digit - IF(digit > 4, 9, 0))')} % 10 = 0"
ROUTING_CHECKSUM = f"{_digit_sum('digit * array(1, 7, 3)[place % 3]')} % 10 = 0"
# ISO 13616: move the first four characters to the end and map letters to 10-35; the result mod 97 must be 1.
MOD_97 = let(
    _check_with_length_bounds(
        "account",
        15,
        34,
        "aggregate(transform(sequence(1, length(account)), place -> ascii(substr(account, place, 1))), 0,"
        " (rest, code) -> IF(code < 65, rest * 10 + code - 48, rest * 100 + code - 55) % 97) = 1",
    ),
    account="replace(concat(substr(candidate, 5), left(candidate, 4)), ' ', '')",
)
_VALID_OCTETS = "forall(split(candidate, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"

# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES = {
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
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Try country-specific lengths first so a match excludes any uppercase word after it. The generic form is the fallback.
_IBAN_FORMS = (
    *(
        rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)",
)

# Context words, in English, German, French and Spanish.
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|portable|teléfono|móvil"
_REFERENCE_WORDS = "order|invoice|tracking|serial|isbn|bestellung|rechnung|commande|facture|pedido|factura"

CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        supports="email|e-mail|mail|mailto|contact|kontakt|courriel|correo|contacto",
        doubts="placeholder|sample|ssh|git",
        clue="@",
        core=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.5,
        supports="ip|ipv4|address|host|server|client|adresse|serveur|dirección|servidor",
        doubts="version|release|build|section|versión",
        check=_VALID_OCTETS,
        core=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.6,
        supports="card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        doubts=_REFERENCE_WORDS,
        check=_check_with_length_bounds("digits", 12, 19, LUHN),
        core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        supports=_PHONE_WORDS,
        doubts=_REFERENCE_WORDS,
        check=_check_with_length_bounds("digits", 9, 15, "true"),
        core=True,
    ),
)

EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_IBAN_FORMS)})\b",
        0.8,
        supports="iban|account|bank|transfer|konto|compte|virement|cuenta",
        doubts="serial|tracking",
        check=MOD_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.5,
        supports="ssn|social security|taxpayer",
        doubts=_REFERENCE_WORDS,
        check="NOT candidate RLIKE '^(000|666|9)|-00-|-0000'",
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        0.3,
        supports="routing|aba|bank|wire|ach",
        doubts=_REFERENCE_WORDS,
        check=ROUTING_CHECKSUM,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(-])(?<![0-9][\x20.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        0.3,
        supports=_PHONE_WORDS,
        doubts=_REFERENCE_WORDS,
    ),
)


def _packed_lengths(text: str) -> str:
    """Pack the code point and byte lengths into one BIGINT, so a single prefix sum yields both offsets."""
    return f"(shiftleft(CAST(length({text}) AS BIGINT), 32) + octet_length({text}))"


def _recognizer_spans(recognizer: Recognizer, rank: int, min_score: float) -> str:
    """Build SQL for one recognizer's spans in ``body``. Offsets are prefix sums of match and gap lengths."""

    def context_weight(words: str) -> str:
        return f"IF(context RLIKE {lit(rf'(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})')}, {CONTEXT_WEIGHT}, 0)"

    score = let(
        f"least(1, greatest(0, {recognizer.score} + {context_weight(recognizer.supports)} - {context_weight(recognizer.doubts)}))",
        context=f"concat(right(gaps[i], {CONTEXT_BEFORE}), ' ', left(gaps[i + 1], {CONTEXT_AFTER}))",
    )
    is_valid = let(recognizer.check, digits="regexp_replace(candidate, '[^0-9]', '')")
    span = f"""struct(ends[i] - {_packed_lengths("candidate")} AS begins, {rank} AS rank, ends[i] AS ends,
        {lit(recognizer.kind)} AS kind, CAST(IF({is_valid}, {score}, NULL) AS DOUBLE) AS score)"""
    filtered_spans = let(
        f"filter(transform(found, (candidate, i) -> {span}), s -> s.score >= {0 if recognizer.core else min_score})",
        gaps=f"split(body, {lit(recognizer.pattern)})",
        ends=prefix_scan(
            f"transform(found, (candidate, i) -> {_packed_lengths('gaps[i]')} + {_packed_lengths('candidate')})",
            "{0} + {1}",
        ),
    )
    return let(
        f"IF(size(found) > 0, {filtered_spans}, array())",
        found=f"regexp_extract_all(body, {lit(recognizer.pattern)}, 0)",
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``personal_spans``, each with a ``score``, and ``masked_text`` without a shuffle.

    Each recognizer takes the leftmost non-overlapping matches. A match that fails validation is
    dropped without retrying its substrings. Spans of different kinds may overlap, and spans with the
    same start follow recognizer order. A null or empty text has no spans and is left unchanged.
    """
    prefilter_aliases = {
        pattern: f"clue_{i}"
        for i, pattern in enumerate(sorted({r.clue for r in recognizers}))
    }
    span_arrays = (
        f"IF({prefilter_aliases[r.clue]}, {_recognizer_spans(r, rank, min_score)}, array())"
        for rank, r in enumerate(recognizers)
    )
    span = """struct(s.kind AS kind, shiftright(s.begins, 32) AS start, shiftright(s.ends, 32) AS end,
        s.begins & 4294967295 AS start_byte, s.ends & 4294967295 AS end_byte, s.score AS score)"""
    spans = let(
        f"transform(sort_array(concat({', '.join(span_arrays)})), s -> {span})",
        body=f"coalesce({TEXT}, '')",
        **{
            alias: f"body RLIKE {lit(pattern)}"
            for pattern, alias in prefilter_aliases.items()
        },
    )
    spans_df = docs.withColumns(to_column_map(personal_spans=spans))
    return spans_df.withColumns(
        to_column_map(masked_text=replace_spans("personal_spans", KIND_MARKER))
    )
