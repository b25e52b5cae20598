"""Detect toxic passages as maximum-scoring segments of token log-odds.

Each token is scored by its log-odds of occurring in toxic versus clean text. One linear scan finds all maximal
segments of a text (Ruzzo and Tompa, 1999). Extreme-value statistics (Karlin and Altschul, 1993) give their
significance relative to a clean text of the same length, so short passages are detected in long texts and length
alone does not raise the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from strikemood.llm import arrays
from strikemood.llm.arrays import Ragged
from strikemood.session import Materializer, scratch_tables

N_FOLDS = 5
# Minimum likelihood-ratio statistic and log-odds for a word or stem to receive a score.
_MIN_SIGNIFICANCE = 15.0
_MIN_LOG_ODDS = 2.0
# Only words and stems at least this many standard deviations above the base rate are tested.
_MIN_DEVIATION = 3.0
# The weight of a Dirichlet prior, in documents.
_PRIOR_WEIGHT = 1.0
_PRIOR_SLOPE = 2.0
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)

# (first token position, last token position, score)
Segment = tuple[int, int, float]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by word, with a fallback to stems for unknown words and a negative ``background`` score otherwise."""

    words: pd.Series
    stems: pd.Series
    background: float

    def scan(self, tokens: Ragged) -> Iterator[tuple[list[Segment], list[float]]]:
        """Yield each text's maximal segments, with batch-relative positions, and the segment scores used as evidence.

        Evidence is deduplicated: a word that recurs with the same neighbours, as in a repeated line, counts only on
        its first occurrence.
        """
        scores = np.append(self.stems, 0.0)[
            self.stems.index.get_indexer(tokens.values >> 32)
        ]
        word_indices = self.words.index.get_indexer(tokens.values)
        scores[word_indices >= 0] = self.words.to_numpy()[
            word_indices[word_indices >= 0]
        ]
        hits = Ragged(np.arange(len(scores)), tokens.offsets).where(scores > 0)
        for index, (start, end) in enumerate(pairwise(tokens.offsets.tolist())):
            positions = hits.row(index).tolist()
            first_by_context = {
                tokens.values[max(pos - 1, start) : min(pos + 2, end)].tobytes(): pos
                for pos in reversed(positions)
            }
            all_segments, deduplicated_segments = (
                maximal_segments(
                    hit_positions, scores[hit_positions].tolist(), self.background
                )
                for hit_positions in (positions, sorted(first_by_context.values()))
            )
            yield all_segments, [score for _, _, score in deduplicated_segments]


@dataclass(frozen=True)
class CleanTailModel:
    """Null model: a clean text of n tokens averages ``n * exp(log_rate - decay * s)`` segments scoring at least s."""

    decay: float
    log_rate: float

    def surprises(self, scores: list[float], n_tokens: int) -> np.ndarray:
        """Return the negative log E-value (expected count in clean text) of each segment."""
        return (
            self.decay * np.asarray(scores) - self.log_rate - np.log(max(n_tokens, 1))
        )

    def evidence(self, scores: list[float], n_tokens: int) -> float:
        """Return the negative log-probability of the top r segments' sum in clean text, maximized over r."""
        if not len(scores):
            return 0.0
        neg_log_e_values = -np.sort(-self.surprises(scores, n_tokens))
        sums = np.cumsum(neg_log_e_values[neg_log_e_values > 0])
        r = np.arange(1, len(sums) + 1)
        log_orderings = 2 * np.cumsum(np.log(r)) - np.log(r)
        joint_evidence = sums + log_orderings - (r - 1) * np.log(2 * (sums + r))
        return float(joint_evidence.max(initial=np.logaddexp(0, neg_log_e_values[0])))


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model that scores a text as the logistic function of ``intercept + slope * log(1 + evidence)``."""

    lexicon: Lexicon
    tail: CleanTailModel
    intercept: float
    slope: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Return ``doc_id, score, passages`` for every row, where ``score`` is the probability that the text is toxic.

    ``passages`` lists each segment whose E-value (expected count in a clean text of the same length) is at most
    ``max_e_value``, with its start and end in code points. Null or empty texts get no passages and the lowest score.
    Null ids and duplicate rows pass through; other columns are ignored.
    Texts are never truncated, and empty input gives an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            **_score_batch(batch["text"], model, max_e_value),
        }

    return arrays.map_texts(
        docs, score_batch, f"doc_id long, score double, passages {_PASSAGES_SCHEMA}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Requires no shuffle."""
    return arrays.filter_texts(
        docs, lambda texts: _score_batch(texts, model, 0.0)["score"] < threshold
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_words: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``). Conflicts resolve to 1.

    At most ``max_examples`` labelled documents are sampled by hash, and near-duplicates among them are removed.
    The lexicon is built from all informative words; more than ``max_words`` of them raises ``ValueError``. The tail
    model and the logistic calibration are fitted on out-of-fold scores. If either class has no words, the model
    scores every text 0.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    with scratch_tables(docs.sparkSession) as store:
        examples = _drop_near_duplicate_examples(
            store(
                docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
            ),
            store,
        )
        counts = store(_document_counts(examples))
        sums = counts.agg(
            *(F.sum(col("cells")[cell]) for cell in range(2 * N_FOLDS))
        ).first()
        fold_totals = np.array([total or 0 for total in sums]).reshape(N_FOLDS, 2)
        if not fold_totals.sum(axis=0).all():
            empty_scores = pd.Series(index=pd.Index([], np.int64), dtype=float)
            return ToxicityModel(
                Lexicon(empty_scores, empty_scores, -1.0),
                CleanTailModel(1.0, 0.0),
                -np.inf,
                0.0,
            )
        vocabulary = _select_informative_words(
            counts, fold_totals[:, 1].sum() / fold_totals.sum(), max_words + 1
        ).toArrow()
        if vocabulary.num_rows > max_words:
            raise ValueError(
                f"over {max_words} words are telling; raise max_words or lower max_examples"
            )

        fold_counts = arrays.from_arrow(vocabulary["cells"]).values.reshape(
            -1, N_FOLDS, 2
        )
        word_counts = fold_counts.sum(axis=1)
        class_totals = fold_totals.sum(axis=0)
        lexicons = [
            _build_lexicon(
                vocabulary,
                word_counts - fold_counts[:, fold],
                class_totals - fold_totals[fold],
            )
            for fold in range(N_FOLDS)
        ]
        out_of_fold = (
            _out_of_fold_segments(examples, lexicons)
            .toArrow()
            .sort_by("doc_id")
            .to_pandas()
        )

    tail = _fit_tail(out_of_fold[out_of_fold["toxic"] == 0])
    evidence = np.array(
        [
            tail.evidence(*example)
            for example in zip(out_of_fold["scores"], out_of_fold["n_tokens"])
        ]
    )
    intercept, slope = _fit_logistic(
        np.log1p(evidence), out_of_fold["toxic"].to_numpy()
    )
    return ToxicityModel(
        _build_lexicon(vocabulary, word_counts, class_totals), tail, intercept, slope
    )


def maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time.

    The tokens at ``positions`` have the positive ``scores``, and all others score ``background``.
    """
    # Each entry: first and last position, cumulative score before and after, and the index of the last entry with
    # a lower starting cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        first, start_total = position, total + background * (
            position - prev_position - 1
        )
        total = start_total + score
        prev_position = position
        lower_index = len(stack) - 1
        while lower_index >= 0:
            start, _, total_before, total_after, next_lower_index = stack[lower_index]
            if total_before < start_total:
                if total_after >= total:
                    break
                first, start_total = start, total_before
                del stack[lower_index:]
            lower_index = next_lower_index
        stack.append((first, position, start_total, total, lower_index))
    return [
        (first, last, total_after - total_before)
        for first, last, total_before, total_after, _ in stack
    ]


def _tokenize(texts: pa.Array) -> tuple[Ragged, Ragged, np.ndarray, np.ndarray]:
    """Return the tokens, the lowercased text bytes, and each token's start and end offsets into those bytes.

    A token's upper 32 bits hold its stem (the first four bytes), and its lower 32 bits a hash of the whole word.
    """
    text_bytes = arrays.text_bytes(pc.utf8_lower(texts))
    starts, ends = arrays.find_runs(text_bytes, arrays.ALPHANUMERIC_MASK)
    word_hashes = arrays.hash_runs(text_bytes, starts, ends)
    stems = arrays.leading_bytes(
        text_bytes.values, starts, np.minimum(ends - starts, 4)
    ).view(np.int64)
    return (
        Ragged(stems | (word_hashes.values & 0xFFFFFFFF), word_hashes.offsets),
        text_bytes,
        starts,
        ends,
    )


def _score_batch(texts: pa.Array, model: ToxicityModel, max_e_value: float) -> dict:
    tokens, text_bytes, starts, ends = _tokenize(texts)
    evidence = np.zeros(len(texts))
    significant_segments = []
    for row, ((segments, scores), n_tokens) in enumerate(
        zip(model.lexicon.scan(tokens), tokens.sizes)
    ):
        if segments:
            evidence[row] = model.tail.evidence(scores, n_tokens)
            e_values = np.exp(
                -model.tail.surprises([score for _, _, score in segments], n_tokens)
            )
            significant_segments += [
                (*segment, e_value)
                for segment, e_value in zip(segments, e_values)
                if e_value <= max_e_value
            ]

    first, last, log_odds, e_values = np.array(significant_segments).reshape(-1, 4).T
    rows, *span = arrays.code_point_spans(
        text_bytes, starts[first.astype(int)], ends[last.astype(int)]
    )
    passages = pa.StructArray.from_arrays(
        [*span, log_odds, e_values], ["start", "end", "log_odds", "e_value"]
    )
    return {
        "score": _logistic(model.intercept + model.slope * np.log1p(evidence)),
        "passages": Ragged(
            passages, np.searchsorted(rows, np.arange(len(texts) + 1))
        ).to_arrow(),
    }


def _drop_near_duplicate_examples(
    examples: DataFrame, store: Materializer
) -> DataFrame:
    """Remove near-duplicates within each class and assign a ``fold``.

    An example is kept if it has the lowest ``doc_id`` for each of its two smallest shingle hashes.
    """

    def compute_sketches(batch: pa.RecordBatch) -> dict:
        shingles = arrays.unique_per_row(
            arrays.shingle_hashes(_tokenize(batch["text"])[0], 5)
        )
        min_hashes = shingles.where(arrays.ragged_indices(shingles.sizes)[1] < 2)
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "sketch": min_hashes.to_arrow(),
        }

    sketches = arrays.map_texts(
        examples,
        compute_sketches,
        "doc_id long, toxic long, sketch array<long>",
        ("doc_id", "toxic"),
    )
    hashes = sketches.select(
        "doc_id",
        "toxic",
        size("sketch").alias("n_hashes"),
        explode("sketch").alias("hash"),
    )
    first_per_hash = hashes.groupBy("toxic", "hash").agg(
        F.min(struct("doc_id", "n_hashes")).alias("first")
    )
    canonical_ids = (
        first_per_hash.groupBy("first")
        .count()
        .filter(col("count") == col("first.n_hashes"))
        .select("first.doc_id")
    )
    deduplicated = examples.join(broadcast(store(canonical_ids)), "doc_id", "left_semi")
    return deduplicated.withColumn(
        "fold", pmod(F.hash("doc_id"), lit(N_FOLDS)).cast("long")
    )


def _document_counts(examples: DataFrame) -> DataFrame:
    """Return ``token, cells``, where ``cells`` holds the token's clean and toxic document frequencies per fold."""

    def extract_distinct_tokens(batch: pa.RecordBatch) -> dict:
        return {
            "cell": batch["cell"],
            "tokens": arrays.unique_per_row(_tokenize(batch["text"])[0]).to_arrow(),
        }

    cell = (2 * col("fold") + col("toxic")).alias("cell")
    doc_tokens = arrays.map_texts(
        examples, extract_distinct_tokens, "cell long, tokens array<long>", (cell,)
    )
    cell_counts = array(
        *(count_if(col("cell") == index) for index in range(2 * N_FOLDS))
    )
    return (
        doc_tokens.select("cell", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(cell_counts.alias("cells"))
    )


def _select_informative_words(
    counts: DataFrame, base_rate: float, max_words: int
) -> DataFrame:
    """Select the words whose toxic rate, or whose stem's toxic rate, is significantly above ``base_rate``."""

    def z_score(n_toxic: Column, n_total: Column) -> Column:
        return when(
            n_toxic >= 2,
            (n_toxic - n_total * base_rate)
            / sqrt(n_total * base_rate * (1 - base_rate)),
        )

    n_toxic = sum(col("cells")[cell] for cell in range(1, 2 * N_FOLDS, 2))
    n_total = sum(col("cells")[cell] for cell in range(2 * N_FOLDS))
    words = counts.withColumn("stem", shiftright("token", 32))
    stems = words.groupBy("stem").agg(
        z_score(F.sum(n_toxic / n_total), count("*")).alias("of_stem")
    )
    stems = (
        stems.filter(col("of_stem") >= _MIN_DEVIATION)
        .orderBy(desc("of_stem"), "stem")
        .limit(max_words)
    )
    max_z_score = greatest(z_score(n_toxic, n_total), "of_stem")
    informative_words = words.join(broadcast(stems), "stem", "left").filter(
        max_z_score >= _MIN_DEVIATION
    )
    by_stem = col("of_stem").isNotNull().alias("by_stem")
    return (
        informative_words.orderBy(max_z_score.desc(), "token")
        .limit(max_words)
        .select("token", "cells", by_stem)
    )


def _build_lexicon(words: pa.Table, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Estimate log-odds from clean and toxic counts, using an informative stem's posterior as its words' prior.

    Each distinct word counts once towards its stem, so one frequent word doesn't bias the others.
    """
    words = words.filter(counts.any(axis=1))
    counts = counts[counts.any(axis=1)]
    tokens = words["token"].to_numpy()
    base_rates = (totals + 1) / (totals + 1).sum()

    def posterior(observed: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (observed + _PRIOR_WEIGHT * prior) / (
            observed.sum(axis=1, keepdims=True) + _PRIOR_WEIGHT
        )

    def log_odds(probabilities: np.ndarray) -> np.ndarray:
        return np.log(probabilities / base_rates) @ [-1, 1]

    def is_significant(observed: np.ndarray) -> np.ndarray:
        expected = observed.sum(axis=1, keepdims=True) * base_rates
        return (
            2 * (observed * np.log(np.maximum(observed, 1e-12) / expected)).sum(axis=1)
            >= _MIN_SIGNIFICANCE
        )

    stems, stem_indices = np.unique(tokens >> 32, return_inverse=True)
    stem_counts = np.zeros((len(stems), 2))
    np.add.at(stem_counts, stem_indices, counts / counts.sum(axis=1, keepdims=True))
    stem_posteriors = posterior(stem_counts, base_rates)
    # Stems not flagged by_stem have incomplete counts, because only their most toxic words were selected.
    is_complete = np.bincount(stem_indices, words["by_stem"].to_numpy(), len(stems)) > 0
    is_informative_stem = (
        is_complete
        & is_significant(stem_counts)
        & (log_odds(stem_posteriors) >= _MIN_LOG_ODDS)
    )

    scores = log_odds(
        posterior(
            counts,
            np.where(is_informative_stem[:, None], stem_posteriors, base_rates)[
                stem_indices
            ],
        )
    )
    is_informative_word = (
        is_informative_stem[stem_indices] | is_significant(counts)
    ) & (scores >= _MIN_LOG_ODDS)
    background_rates = 1 - counts[is_informative_word].sum(axis=0) / (totals + 1)
    return Lexicon(
        words=pd.Series(np.where(is_informative_word, scores, 0.0), tokens)[
            is_informative_word | is_informative_stem[stem_indices]
        ],
        stems=pd.Series(log_odds(stem_posteriors), stems)[is_informative_stem],
        background=min(float(np.log(background_rates[1] / background_rates[0])), -1e-3),
    )


def _out_of_fold_segments(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by("fold")
        n_tokens = []
        scores = []
        for fold, lexicon in enumerate(lexicons):
            tokens = _tokenize(batch["text"].filter(pc.equal(batch["fold"], fold)))[0]
            n_tokens += tokens.sizes.tolist()
            scores += [evidence_scores for _, evidence_scores in lexicon.scan(tokens)]
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "n_tokens": n_tokens,
            "scores": scores,
        }

    schema = "doc_id long, toxic long, n_tokens long, scores array<double>"
    return arrays.map_texts(examples, scan_batch, schema, ("doc_id", "toxic", "fold"))


def _fit_tail(clean_examples: pd.DataFrame) -> CleanTailModel:
    """Fit an exponential tail to the segment scores of clean texts, using the median for robustness to label noise.

    The decay is capped at 1, its value for true log-odds, as estimated log-odds should not do better.
    """
    excesses = (
        np.concatenate([[_MIN_LOG_ODDS], *clean_examples["scores"]]) - _MIN_LOG_ODDS
    )
    decay = np.log(2) / max(np.median(excesses), np.log(2))
    return CleanTailModel(
        decay,
        np.log(len(excesses) / clean_examples["n_tokens"].sum())
        + decay * _MIN_LOG_ODDS,
    )


def _fit_logistic(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope by Newton's method, using Platt's label smoothing to keep them finite.

    The slope is regularized towards its prior mean, which dominates when the data is uninformative.
    """
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    inputs = np.column_stack((np.ones(len(values)), values))
    weights = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(inputs @ weights)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + np.diag([0.0, 1.0])
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - fitted) + [0.0, _PRIOR_SLOPE - weights[1]]
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
