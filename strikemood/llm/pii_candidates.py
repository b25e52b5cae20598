"""Column expressions that find candidate PII spans and extract their format and context features."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from strikemood.llm.documents import let

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "cell", "fax"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "bank", "account", "transfer"),
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Keywords that typically precede numbers that are not PII.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
    "version",
    "build",
    "ticket",
    "total",
)
_CONTEXT_CHARS = 24


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 if the check passes."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.try_cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are candidates. Those passing ``is_certain`` need no model."""

    kind: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


# Lookbehinds and possessive quantifiers keep matching linear-time and avoid stack overflows on very long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", _is_ip),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", _is_card),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", _is_phone),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)\d{3,4}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    CandidateGenerator("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
)
# Every generator requires one of these characters, so texts without any are skipped after a single scan.
_PREFILTER_PATTERN = r"[0-9@:\[(]"


def find_candidate_spans(text: Column) -> Column:
    """Return all generators' spans as ``kind, start, end, certain, value, before, after`` structs. They may overlap."""
    candidates = concat(
        *(_generate_spans(text, generator) for generator in CANDIDATE_GENERATORS)
    )
    return when(text.rlike(_PREFILTER_PATTERN), candidates).otherwise(array())


def features(span: Column) -> Column:
    """Return the model features of a candidate span as a numeric array."""
    kind = span["kind"]
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b")

    def build_features(digits: Column) -> Column:
        format_features = [
            length(value),
            length(digits),
            regexp_count(value, lit("[A-Za-z]")),
            *(regexp_count(value, lit(f"[{char}]")) for char in " .:(+-"),
            size(array_distinct(split(digits, ""))),
            F.ascii(digits),
            value.contains("::"),
            _is_card(value),
        ]
        context_features = [
            coalesce(
                *(
                    when(kind == name, is_preceded_by(keywords))
                    for name, keywords in CONTEXT_KEYWORDS.items()
                )
            ),
            is_preceded_by(NON_PII_KEYWORDS),
            before.rlike(r"(?:[\w+]|\d[.,/-])\z"),
            after.rlike(r"^(?:\w|[.,/-]\d)"),
            before.rlike(r"[\d)] \z"),
            after.rlike(r"^ \d"),
        ]
        return array(
            *(
                x.cast("double")
                for x in (
                    *(kind == name for name in PII_KINDS),
                    *format_features,
                    *context_features,
                )
            )
        )

    return let(extract_digits(value), build_features)


def _generate_spans(text: Column, generator: CandidateGenerator) -> Column:
    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        # Spark has no cumulative sum over arrays, so derive the end offsets from an array with one flag per code point.
        steps = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        end_flags = flatten(
            transform(
                steps,
                lambda step: array_append(array_repeat(lit(False), step - 1), True),
            )
        )
        ends = array_compact(
            transform(end_flags, lambda is_end, position: when(is_end, position + 1))
        )
        return transform(
            ends,
            lambda end, i: struct(
                lit(generator.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(matches[i]).alias("certain"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches),
        array(),
    )
