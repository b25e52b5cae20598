"""Secret detection using regex patterns for known formats and randomness tests for everything else.

Each long token is tested against uniformly random strings of the same encoding and length. P-values are uniform
for real keys but concentrate near zero for identifiers and paths. That excess, estimated over the whole corpus
(following Storey, 2002), determines the minimum p-value for each encoding and length.

Some words also have a high p-value, so each token is also scored against a model of ordinary tokens. The resulting
likelihood ratio is an e-value, and the e-BH procedure (Wang and Ramdas, 2022) determines its cutoff. This allows
an encoding and length with no keys to produce no discoveries.
"""

import re
from collections import Counter
from collections.abc import Callable
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_arrays,
    sqrt,
    when,
)

from strikemood.llm import arrays
from strikemood.llm.arrays import Ragged
from strikemood.session import materialize

# Kind, regex, and minimum length of the last capture group (or of the whole match if there are no groups).
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 18),
    ("hex", r"[0-9a-f]{16,}", 16),
)
SECRET_KINDS = (*(kind for kind, _, _ in PATTERNS), "random")

# A token's encoding is the first alphabet that contains all its characters. Numbers are not tested.
ALPHABETS = {
    "number": digits,
    "lower letters": ascii_lowercase,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "upper letters": ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_SKIPPED_ENCODINGS = ("number",)
# Approximate frequencies of a-z per thousand letters of prose, and the probability of a vowel after a consonant
# and after a vowel.
_LETTER_COUNTS = (
    80,
    17,
    33,
    40,
    127,
    20,
    20,
    35,
    78,
    4,
    10,
    45,
    27,
    72,
    68,
    23,
    4,
    65,
    68,
    75,
    38,
    12,
    12,
    3,
    12,
    6,
)
_VOWEL_PROBS = (0.58, 0.17)
# Approximate character class transition probabilities in words, identifiers and paths. Rows are the current class
# and columns the next, both ordered as punctuation, digit, lowercase, uppercase.
_CLASS_TRANSITION_PROBS = (
    (0.05, 0.15, 0.55, 0.25),
    (0.15, 0.65, 0.1, 0.1),
    (0.07, 0.02, 0.82, 0.09),
    (0.05, 0.02, 0.53, 0.4),
)
MIN_TOKEN_LENGTH = 16
# Tokens are runs of bytes in the first mask. If one isn't random, its alphanumeric runs (second mask) are tested too.
_TOKEN_BYTE_MASKS = [
    bytes(chr(byte) in ALPHABETS["base62"] + punctuation for byte in range(256))
    for punctuation in ("+/-_", "")
]
# Number of equal-width p-value bins. A token in the lowest bin has failed the tests and is never a secret.
_N_P_VALUE_BINS = 100
# Evidence (the log-likelihood ratio) is also binned, and capped above the cutoff that any token count could require.
_BINS_PER_NAT, _MAX_EVIDENCE = 10, 100
# Number of simulated strings the statistic is ranked against, and the length beyond which its distribution is stable.
_N_SIMULATIONS = 2000
_SIMULATED_LENGTH = 256
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, encoding: string, p_value: double, evidence: double>>"
_FAILED_COUNTS_SCHEMA = "array<struct<encoding: string, length: long, n: long>>"

# Maps an encoding and a length to the sorted test statistics of random strings.
NullDistribution = Callable[[str, int], np.ndarray]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id, spans`` for every row, with each secret's ``kind`` and its ``start`` and ``end`` in code points.

    Matches of ``PATTERNS`` are leftmost, non-overlapping within a kind, and always reported. A token not covered by a
    match is reported as ``random``, with its ``encoding``, ``p_value`` and ``evidence``, if both scores reach the cutoffs
    for its encoding and length. Spans are ordered by start, then by ``SECRET_KINDS``. The secret text is not returned.

    A null text has no spans. Null ids and duplicate rows pass through; other columns are ignored.
    Texts are never truncated, and an empty table gives an empty result.
    """
    distribution_cache: dict[tuple[str, int], np.ndarray] = {}

    def get_null_distribution(encoding: str, length: int) -> np.ndarray:
        key = encoding, min(length, _SIMULATED_LENGTH)
        if key not in distribution_cache:
            distribution_cache[key] = _simulate_null_distribution(*key)
        return distribution_cache[key]

    def scan(batch: pa.RecordBatch) -> dict:
        spans, failed_counts = _scan_batch(batch["text"], get_null_distribution)
        # Only corpus-wide totals matter, so store the whole batch's counts on its first row.
        failed_by_row = [
            [] if row else [(*key, n) for key, n in failed_counts.items()]
            for row in range(len(spans))
        ]
        return {"doc_id": batch["doc_id"], "spans": spans, "failed": failed_by_row}

    candidates_df = materialize(
        arrays.map_texts(
            docs,
            scan,
            f"doc_id long, spans {_SPANS_SCHEMA}, failed {_FAILED_COUNTS_SCHEMA}",
        )
    )
    min_p_bins = _p_value_cutoffs(candidates_df, false_discovery_rate)
    min_evidence_bins = _evidence_cutoffs(candidates_df, false_discovery_rate)

    def is_secret(span: Column) -> Column:
        stratum = _span_stratum(span)
        is_discovered = (_p_value_bin(span) >= min_p_bins[stratum]) & (
            _evidence_bin(span) >= min_evidence_bins[stratum]
        )
        return (span["kind"] != "random") | is_discovered

    return candidates_df.select("doc_id", F.filter("spans", is_secret).alias("spans"))


def randomness_statistic(symbols: np.ndarray, alphabet: str) -> np.ndarray:
    """Measure the non-randomness of each row of symbol indices as the sum of squared deviations from four tests.

    These are chi-squared tests on the symbols and on their classes (digit, lower, upper, other), a runs test
    around the midpoint of the alphabet, and a lag-1 serial correlation test.
    Single-case words often pass all four, so letter-only alphabets add a fifth: the log-odds of natural language.
    """
    (n_rows, length), alphabet_size = symbols.shape, len(alphabet)
    flat_indices = symbols + alphabet_size * np.arange(n_rows)[:, None]
    counts = np.bincount(
        flat_indices.ravel(), minlength=n_rows * alphabet_size
    ).reshape(-1, alphabet_size)
    symbol_classes = _character_classes(alphabet)
    class_one_hot = symbol_classes[:, None] == np.unique(symbol_classes)

    def chi_squared(observed: np.ndarray, expected: np.ndarray | float) -> np.ndarray:
        return ((observed - expected) ** 2 / expected).sum(axis=1)

    uniformity = (
        chi_squared(counts, length / alphabet_size) - (alphabet_size - 1)
    ) ** 2 / (2 * (alphabet_size - 1))
    class_balance = chi_squared(
        counts @ class_one_hot, length * class_one_hot.mean(axis=0)
    )
    z_scores = (symbols - (alphabet_size - 1) / 2) / np.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    lag_products = z_scores[:, 1:] * z_scores[:, :-1]
    runs = np.sign(lag_products).sum(axis=1) ** 2 / (length - 1)
    serial_correlation = lag_products.sum(axis=1) ** 2 / (length - 1)
    language_score = (
        (2 * np.maximum(_letter_log_odds(symbols).sum(axis=1), 0)) ** 2
        if alphabet.isalpha()
        else 0
    )
    return uniformity + class_balance + runs + serial_correlation + language_score


def key_log_likelihood_ratio(symbols: np.ndarray, alphabet: str) -> np.ndarray:
    """Return the log-likelihood ratio of a random key versus an ordinary token for each row of symbol indices.

    Ordinary tokens tend to stay within a character class, and their letter sequences resemble natural language.
    """
    symbol_classes = _character_classes(alphabet)
    class_sizes = np.bincount(symbol_classes, minlength=len(_CLASS_TRANSITION_PROBS))
    transition_probs = np.array(_CLASS_TRANSITION_PROBS) * (class_sizes > 0)
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    classes = symbol_classes[symbols]
    class_log_probs = np.log(transition_probs[classes[:, :-1], classes[:, 1:]]).sum(
        axis=1
    ) - np.log(np.count_nonzero(class_sizes))
    letters = np.array([ascii_lowercase.find(symbol.lower()) for symbol in alphabet])[
        symbols
    ]
    letter_log_probs = _letter_log_odds(letters) - np.log(len(ascii_lowercase))
    emission_log_probs = np.where(
        letters >= 0, letter_log_probs, -np.log(class_sizes[classes])
    ).sum(axis=1)
    return (
        -symbols.shape[1] * np.log(len(alphabet)) - class_log_probs - emission_log_probs
    )


def _character_classes(alphabet: str) -> np.ndarray:
    return np.array(
        [
            symbol.isdigit() + 2 * symbol.islower() + 3 * symbol.isupper()
            for symbol in alphabet
        ]
    )


def _letter_log_odds(symbols: np.ndarray) -> np.ndarray:
    """Return per-letter log-odds of a word versus random text, using letter frequencies and vowel transitions."""
    letters = symbols % len(ascii_lowercase)
    counts = np.array(_LETTER_COUNTS)
    is_vowel = np.array([letter in "aeiouy" for letter in ascii_lowercase], np.int8)
    within_class_probs = counts / np.bincount(is_vowel, counts)[is_vowel]
    vowel_mask = is_vowel[letters]
    vowel_probs = np.insert(
        np.array(_VOWEL_PROBS)[vowel_mask[:, :-1]],
        0,
        counts @ is_vowel / counts.sum(),
        axis=1,
    )
    letter_probs = (
        np.where(vowel_mask, vowel_probs, 1 - vowel_probs) * within_class_probs[letters]
    )
    return np.log(letter_probs * len(ascii_lowercase))


def _simulate_null_distribution(encoding: str, length: int) -> np.ndarray:
    alphabet = ALPHABETS[encoding]
    symbols = np.random.default_rng([len(alphabet), length]).integers(
        len(alphabet), size=(_N_SIMULATIONS, length)
    )
    return np.sort(randomness_statistic(symbols, alphabet))


def _scan_batch(
    texts: pa.Array, null_distribution: NullDistribution
) -> tuple[list[list[tuple]], Counter[tuple[str, int]]]:
    """Return each text's candidate spans and the number of tokens that failed the tests, by encoding and length."""
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *match.span(), None, None, None)
                for match in matches
                if len(match[match.re.groups]) >= min_length
            ]

    @cache
    def get_coverage_mask(row: int) -> np.ndarray:
        is_covered = np.zeros(data.sizes[row], np.bool_)
        for _, start, end, *_ in spans[row]:
            is_covered[start:end] = True
        return is_covered

    data = arrays.text_bytes(texts)
    failed_counts = Counter()
    previous_runs = ([], [])
    for byte_mask in _TOKEN_BYTE_MASKS:
        starts, ends = arrays.find_runs(data, byte_mask)
        is_long = ends - starts >= MIN_TOKEN_LENGTH
        starts, ends = starts[is_long], ends[is_long]
        is_new = ~(np.isin(starts, previous_runs[0]) & np.isin(ends, previous_runs[1]))
        starts, ends = previous_runs = starts[is_new], ends[is_new]
        encodings, p_values, evidence = _test_token_randomness(
            data.values, starts, ends - starts, null_distribution
        )
        passed = p_values >= 1 / _N_P_VALUE_BINS
        failed_counts.update(zip(encodings[~passed], (ends - starts)[~passed].tolist()))
        locations = arrays.code_point_spans(data, starts[passed], ends[passed])
        for row, start, end, *test_result in zip(
            *locations, encodings[passed], p_values[passed], evidence[passed]
        ):
            if not get_coverage_mask(row)[start:end].all():
                get_coverage_mask(row)[start:end] = True
                spans[row].append(("random", start, end, *test_result))
    return [
        sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
    ], failed_counts


def _test_token_randomness(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    null_distribution: NullDistribution,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's encoding, empirical p-value against random strings, and evidence (log-likelihood ratio)."""
    token_indices, positions = arrays.ragged_indices(lengths)
    tokens = Ragged(
        data[starts[token_indices] + positions], arrays.sizes_to_offsets(lengths)
    )
    encodings = np.full(len(starts), "", object)
    p_values = np.zeros(len(starts))
    evidence = np.zeros(len(starts))
    for encoding, alphabet in ALPHABETS.items():
        symbols = np.array([alphabet.find(chr(byte)) for byte in range(128)], np.int8)[
            tokens.values
        ]
        matches_encoding = (encodings == "") & (
            np.minimum.reduceat(symbols, tokens.offsets[:-1]) >= 0
        )
        encodings[matches_encoding] = encoding
        for length in (
            ()
            if encoding in _SKIPPED_ENCODINGS
            else np.unique(lengths[matches_encoding])
        ):
            indices = np.flatnonzero(matches_encoding & (lengths == length))
            rows = symbols[tokens.offsets[indices, None] + np.arange(length)]
            statistics, evidence[indices] = randomness_statistic(
                rows, alphabet
            ), key_log_likelihood_ratio(rows, alphabet)
            p_values[indices] = (
                1
                - np.searchsorted(null_distribution(encoding, int(length)), statistics)
                / _N_SIMULATIONS
            )
    return encodings, p_values, evidence


def _p_value_bin(span: Column) -> Column:
    return floor(span["p_value"] * _N_P_VALUE_BINS + 1e-9)


def _evidence_bin(span: Column) -> Column:
    return floor(
        least(greatest(span["evidence"], lit(-_MAX_EVIDENCE)), lit(_MAX_EVIDENCE))
        * _BINS_PER_NAT
    )


def _stratum(encoding: Column, length: Column) -> Column:
    """Build a stratum key from the encoding and log2 length bucket. The tests have far more power on long tokens."""
    return concat_ws(" ", encoding, floor(log2(length + 0.5)))


def _span_stratum(span: Column) -> Column:
    return _stratum(span["encoding"], span["end"] - span["start"])


def _histogram(
    candidates_df: DataFrame, bin_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return ``stratum, bin, count`` for the tokens that passed the randomness tests."""
    span = col("span")
    passed_df = candidates_df.select(explode("spans").alias("span")).filter(
        span["kind"] == "random"
    )
    return passed_df.groupBy(
        _span_stratum(span).alias("stratum"), bin_fn(span).alias("bin")
    ).count()


def _build_cutoff_map(bins_df: DataFrame, is_valid_cutoff: Column) -> Column:
    """Collect each stratum's cutoff into a literal map. It is small: a few encodings and at most 31 length buckets."""
    valid_bins_df = bins_df.withColumn("is_enough", is_valid_cutoff).filter("is_enough")
    cutoffs = dict(valid_bins_df.groupBy("stratum").agg(F.min("bin")).collect())
    return map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values()))).cast(
        "map<string, long>"
    )


def _p_value_cutoffs(candidates_df: DataFrame, false_discovery_rate: float) -> Column:
    """Return each stratum's lowest p-value cutoff bin that keeps the estimated false discovery rate within the target.

    The number of random tokens per bin is estimated from the upper half of the bins, plus two standard deviations.
    """
    stratum_window = Window.partitionBy("stratum")
    middle_bin = _N_P_VALUE_BINS // 2
    n_upper_half = F.sum(
        when(col("bin") >= middle_bin, col("count")).otherwise(0)
    ).over(stratum_window)
    n_random = (
        (n_upper_half + 2 * sqrt(n_upper_half) + 2)
        * (_N_P_VALUE_BINS - col("bin"))
        / middle_bin
    )
    n_discovered = F.sum("count").over(stratum_window.orderBy(desc("bin")))
    is_valid_cutoff = (col("bin") >= middle_bin) | (
        n_discovered - n_random <= n_discovered * false_discovery_rate
    )
    return _build_cutoff_map(_histogram(candidates_df, _p_value_bin), is_valid_cutoff)


def _evidence_cutoffs(candidates_df: DataFrame, false_discovery_rate: float) -> Column:
    """Return the lowest accepted evidence bin for each stratum that has discoveries, using two-stage e-BH.

    Given ``n`` ordinary tokens, the top ``k`` are accepted if each has a likelihood ratio of ``n / (k * rate)`` or
    more. The first stage treats all tested tokens as ordinary, and the second excludes the first stage's discoveries
    from ``n`` (following Benjamini, Krieger and Yekutieli, 2006).
    """
    failed_counts = candidates_df.select(inline("failed")).groupBy(
        _stratum(col("encoding"), col("length")).alias("stratum")
    )
    failed_counts = failed_counts.agg(F.sum("n").alias("count")).withColumn(
        "bin", lit(-_MAX_EVIDENCE * _BINS_PER_NAT)
    )
    stratum_window = Window.partitionBy("stratum")
    n_discovered = F.sum("count").over(stratum_window.orderBy(desc("bin")))
    max_ordinary_tokens = (
        n_discovered * false_discovery_rate * exp(col("bin") / _BINS_PER_NAT)
    )
    count_columns = {
        "n_tested": F.sum("count").over(stratum_window),
        "n_discovered": n_discovered,
        "n_bearable": max_ordinary_tokens,
    }
    bins_df = (
        _histogram(candidates_df, _evidence_bin)
        .unionByName(failed_counts)
        .withColumns(count_columns)
    )
    n_keys = F.max(
        when(col("n_tested") <= col("n_bearable"), col("n_discovered")).otherwise(0)
    ).over(stratum_window)
    return _build_cutoff_map(bins_df, col("n_tested") - n_keys <= col("n_bearable"))
