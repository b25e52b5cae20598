"""Headline normalisation and sentiment score helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_replace,
    rint,
    split,
    trim,
    when,
)

# Patterns removed from lower-cased headlines: URLs first, then cashtags such as $zqvx.
# (?U) enables Unicode whitespace matching, so that a no-break space ends a URL.
URL_PATTERN = r"(?U)(?:http|www)\S+"
CASHTAG_PATTERN = r"\$[\p{L}\p{N}_]+"

# Scores within this distance of zero are neutral.
NEUTRAL_BAND = 0.05
SCORE_DECIMALS = 4
TICKS_PER_SCORE = 10**SCORE_DECIMALS


def clean_title(title: Column) -> Column:
    """Normalise a headline to lower-case a-z words separated by single spaces, removing URLs and cashtags."""
    text = lower(coalesce(title, lit("")))
    text = regexp_replace(regexp_replace(text, URL_PATTERN, ""), CASHTAG_PATTERN, "")
    return trim(regexp_replace(text, "[^a-z]+", " "))


def tokenize_for_search(text: Column) -> Column:
    """Split text into lower-case tokens of Unicode letters and digits."""
    normalised = lower(regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    return array_remove(split(normalised, " "), "")


def sentiment_label(score: Column) -> Column:
    """Label a score ``positive``, ``negative`` or ``neutral``. The neutral band includes its bounds."""
    return (
        when(score > NEUTRAL_BAND, "positive")
        .when(score < -NEUTRAL_BAND, "negative")
        .otherwise("neutral")
    )


def score_ticks(score: Column) -> Column:
    """Convert a score to a fixed-point integer so that sums are exact and order-independent."""
    return rint(score * TICKS_PER_SCORE).cast("long")
