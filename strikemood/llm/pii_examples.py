"""Synthetic annotated sentences for training the PII model when no labeled data is available.

They are generated from format templates, so they contain no real personal data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    left,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strikemood.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    luhn_remainder,
)
from strikemood.session import materialize

# Each placeholder in a template is replaced by a random character from its character set.
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "?": "abcdefghijklmnoprstuw",
    "^": "ABCDEFGHIJKLMNOPRSTUW",
}
# Standalone formats are PII with or without a preceding context keyword; context-dependent formats require one.
STANDALONE_FORMATS = {
    "email": (
        "?????.????@??????.???",
        "????##@????.??",
        "????? [at] ?????? [dot] ???",
        "???.?????(at)?????.??",
    ),
    "ip": (
        "1##.##.1##.#",
        "##.#.##.1##",
        "2001:%%%:%%%%::%%%%:%%%",
        "%%%%:%%%%:%%%:%:%%%%:%%%%:%%:%%%%",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "####.####.####.####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "FR#########################",
        "NL##^^^^##########",
    ),
}
CONTEXT_DEPENDENT_FORMATS = {
    "card": ("#############", "###############", "###################"),
    "phone": ("##########", "### ### ####", "0###########"),
    "ssn": ("#########", "### ## ####"),
}
# Non-PII formats that resemble PII. The numeric formats above are also negatives after one of NON_PII_KEYWORDS.
HARD_NEGATIVE_FORMATS = (
    *(
        "20##-0#-1#",
        "20##-0#-1# 1#:3#:0#",
        "1#:2#:4#",
        "%%:%%:%%:%%:%%:%%",
        "978-#-###-#####-#",
        "#.#.#.9###",
    ),
    *(
        "3.################",
        "#########.##",
        "##",
        "####",
        "######",
        "19## 19## 20## 20##",
        "## ### ###",
        "# # # # # #",
    ),
    *(
        "0000 0000 0000 0000",
        "000-00-0000",
        "111-111-1111",
        "??#########??",
        "%%%%################%%",
        "^^## ^^^^ ^^^^",
    ),
    *(fmt for formats in CONTEXT_DEPENDENT_FORMATS.values() for fmt in formats),
)
# Separators go between a keyword and its value; suffixes follow the value.
_SEPARATORS = (" ", " ", ": ", " no. ", " is ", "\n")
_SUFFIXES = ("", ".", ", ???", " ????", " ?? ?????", ")", "\n??", "!! ???", " ## ????")


def synthetic_annotations(
    spark: SparkSession, n_sentences: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate ``text, spans`` rows with one value per sentence, annotated with ``kind, start, end`` if it is PII."""
    neutral_prefixes = ("", "", "??? ????", "?????,", "??????.")
    cases = [
        *(
            (kind, fmt, (*CONTEXT_KEYWORDS[kind], *neutral_prefixes))
            for kind, formats in STANDALONE_FORMATS.items()
            for fmt in formats * 2
        ),
        *(
            (kind, fmt, CONTEXT_KEYWORDS[kind])
            for kind, formats in CONTEXT_DEPENDENT_FORMATS.items()
            for fmt in formats
        ),
        *(
            ("", fmt, (*NON_PII_KEYWORDS[:3], *neutral_prefixes))
            for fmt in HARD_NEGATIVE_FORMATS
        ),
        *(
            ("", fmt, NON_PII_KEYWORDS)
            for kind in CONTEXT_DEPENDENT_FORMATS
            for fmt in STANDALONE_FORMATS[kind]
            if fmt[0] not in "+("
        ),
    ]

    def random_choice(options: Column, *salts: Column | str) -> Column:
        return options[
            pmod(xxhash64(lit(seed), "id", *map(lit, salts)), size(options)).cast("int")
        ]

    def fill_template(template: Column, salt: str) -> Column:
        charsets = create_map(
            *(
                lit(item)
                for char, charset in _PLACEHOLDERS.items()
                for item in (char, list(charset))
            )
        )
        chars = transform(
            split(template, ""),
            lambda char, i: coalesce(random_choice(charsets[char], salt, i), char),
        )
        return array_join(chars, "")

    case = split(
        random_choice(
            lit(["|".join((kind, fmt, *keywords)) for kind, fmt, keywords in cases]),
            "case",
        ),
        r"\|",
    )
    sampled_df = spark.range(n_sentences, numPartitions=2).withColumn("case", case)
    keyword = random_choice(F.slice("case", 3, 99), "cue")
    separator = random_choice(lit(list(_SEPARATORS)), "link")
    parts_df = sampled_df.select(
        "id",
        col("case")[0].alias("kind"),
        fill_template(concat(lit("???? ?? "), keyword, separator), "before").alias(
            "before"
        ),
        fill_template(col("case")[1], "value").alias("value"),
        fill_template(random_choice(lit(list(_SUFFIXES)), "ending"), "after").alias(
            "after"
        ),
    )
    # Most real card numbers are transcribed correctly, so give most synthetic ones a valid Luhn check digit.
    payload = left("value", length("value") - 1)
    check_digit = (10 - luhn_remainder(concat(extract_digits(payload), lit("0")))) % 10
    is_valid_card = (col("kind") == "card") & random_choice(
        lit([True, True, False]), "valid"
    )
    parts_df = parts_df.withColumn(
        "value",
        when(is_valid_card, concat(payload, check_digit)).otherwise(col("value")),
    )
    span = struct(
        "kind",
        length("before").alias("start"),
        length(concat("before", "value")).alias("end"),
    )
    spans = when(col("kind") != "", array(span)).otherwise(array())
    return materialize(
        parts_df.select(
            concat("before", "value", "after").alias("text"), spans.alias("spans")
        )
    )
