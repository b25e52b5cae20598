"""Lexicon sentiment of headlines, after Hutto and Gilbert (2014).

Headlines are exploded into tokens and joined to the lexicon, so the vocabulary is a table that can
be swapped, and scoring stays in generated code.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    signum,
    sqrt,
    when,
)

from strikemood.functions.dates import utc_date
from strikemood.functions.parsing import parse_seen_time
from strikemood.functions.text import SCORE_DECIMALS, clean_title, sentiment_label
from strikemood.operators.sizing import broadcast_if_small, repartition_small_input

LANGUAGE = "English"

# The constants of the scoring rules: how far a booster or dampener moves a word and how that fades
# one, two and three tokens back, what a negator multiplies by, the weights on either side of "but",
# and the term that squeezes a headline's sum into -1 to 1.
BOOSTER_INCREMENT = 0.293
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
NORMALIZATION_ALPHA = 15


def deduplicate_articles(delivered: DataFrame) -> DataFrame:
    """Each delivered article once: its id, its title and ``seen_ts``, null where the time is malformed."""
    articles = repartition_small_input(
        delivered.select("article_id", "title", "seendate"), "article_id"
    )
    dated = articles.select(
        "article_id", "title", parse_seen_time(col("seendate")).alias("seen_ts")
    )
    return dated.dropDuplicates(["article_id"])


def filter_english(articles: DataFrame) -> DataFrame:
    """The articles whose language is spelled exactly as the lexicon's."""
    return articles.filter(col("lang") == LANGUAGE)


def filter_by_seen_date(delivered: DataFrame, first: date, last: date) -> DataFrame:
    """The articles that may have been seen on these UTC days. Their times sort as text, so this reaches the scan."""
    seen = col("seendate")
    return delivered.filter(
        (seen >= f"{first:%Y%m%d}") & (seen < f"{last + timedelta(1):%Y%m%d}")
    )


def with_seen_date(articles: DataFrame) -> DataFrame:
    """Add the UTC date of ``seen_ts``."""
    return articles.withColumn("seen_date", utc_date("seen_ts"))


def score_tokens(
    articles: DataFrame, lexicon: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """One row per ``token`` of each title, or a single one for a blank title, with the carried columns.

    ``value`` is what a lexicon word adds to its headline after the modifiers before it and the
    contrast of a "but". It is null for any other token.
    """
    words = lexicon.filter((col("token_kind") == "word") & (col("valence") != 0))
    modifiers = lexicon.filter(col("token_kind") != "word").select(
        "token", "token_kind"
    )

    tokens = (
        articles.select(
            *carried,
            regexp_extract_all(clean_title(col("title")), lit("[a-z]{2,}"), 0).alias(
                "all"
            ),
        )
        .withColumn("but_at", array_position("all", "but") - 1)
        .select("*", posexplode_outer("all").alias("at", "token"))
        .join(
            broadcast_if_small(words.select("token", col("valence").alias("value"))),
            "token",
            "left",
        )
    )

    value, kind = col("value"), col("kind")
    modifiers = broadcast_if_small(modifiers)
    for distance, weight in enumerate(DISTANCE_WEIGHTS, start=1):
        push = signum(value) * (BOOSTER_INCREMENT * weight)
        modified = (
            when(kind == "booster", value + push)
            .when(kind == "dampener", value - push)
            .when(kind == "negator", value * NEGATION_FACTOR)
            .otherwise(value)
        )
        tokens = (
            tokens.withColumn(
                "earlier", when(value.isNotNull(), get("all", col("at") - distance))
            )
            .join(modifiers.toDF("earlier", "kind"), "earlier", "left")
            .withColumn("value", modified)
            .drop("earlier", "kind")
        )

    at, but_at = col("at"), col("but_at")
    contrast = (
        when(at < but_at, BEFORE_BUT)
        .when((at > but_at) & (but_at >= 0), AFTER_BUT)
        .otherwise(1.0)
    )
    return tokens.select(*carried, "token", (value * contrast).alias("value"))


def score_titles(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace each article's ``title`` by ``sentiment``, from -1 to 1, and ``sentiment_label``.

    The other columns must tell the articles apart. If the articles are already partitioned by their
    key, as deduplication leaves them, summing the tokens takes no shuffle.
    """
    carried = [name for name in articles.columns if name != "title"]
    total = col("total")
    return (
        score_tokens(articles, lexicon, carried)
        .groupBy(*carried)
        .agg(coalesce(F.sum("value"), lit(0.0)).alias("total"))
        .select(
            *carried,
            F.round(
                total / sqrt(total * total + NORMALIZATION_ALPHA), SCORE_DECIMALS
            ).alias("sentiment"),
        )
        .withColumn("sentiment_label", sentiment_label(col("sentiment")))
    )
