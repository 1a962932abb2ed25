"""A toxicity classifier trained only on positive and unlabelled (PU) examples.

Reports confirm toxic documents, but there are no confirmed negatives. Non-negative PU learning
(Kiryo et al., 2017) treats all unlabelled text as negative, then subtracts the loss of its toxic
fraction, estimated from the positives and the class prior. If the corrected loss falls well below
zero, the model is overfitting and the step performs gradient ascent on that loss instead.

The model is linear in *cues*: words and word prefixes that occur significantly more often in the
positives than in the corpus overall. Prefixes match word forms not seen in training.

A few dozen positives miss some cues and yield spurious ones. Feature selection therefore runs a
second time, adding the unlabelled texts flagged by an initial model as pseudo-positives. Only
confirmed examples are ever used as positives when fitting the weights.

Only the confirmed positives are sampled. Cues are counted over all pseudo-positives and the whole
corpus, and every text contributes to the risk: the corpus is hash-partitioned into blocks, each
block is fitted against all sampled positives, and the weights are averaged.

Every cue with enough evidence is kept, so features are sparse. Near-duplicates share the weight of
one text; otherwise every word of a heavily duplicated toxic text would be selected as a cue.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    segment_ids,
    run_starts,
    slice_batches,
)
from placelex.llm.corpus import sanitize_text
from placelex.llm.near_copies import (
    group_near_duplicates,
    compute_duplicate_weights,
    with_duplicate_weights,
)
from placelex.llm.words import Words
from placelex.operators.copies import deduplicate_by_key
from placelex.operators.joins import join_lookup, join_narrow, get_shuffle_partitions
from placelex.sources.tables import repartition_small_scan
from placelex.workspace import materialize_as_table

THRESHOLD = 0.7
MAX_EXAMPLES = 4_000
TEXTS_PER_BLOCK = 16_000
STEM_LENGTHS = range(3, 10)
# Cue selection thresholds: twice the log-likelihood ratio of observed to expected counts in the
# positives, the estimated toxic fraction of occurrences, and the number of positives with the cue.
MIN_EVIDENCE = 10.0
MIN_PRECISION = 0.4
MIN_EXAMPLES = 3
# Minimum evidence and precision for a high-confidence cue.
SURE_EVIDENCE, SURE_PRECISION = 50.0, 0.8
# Minimum score for a pseudo-positive, and minimum cue evidence in the second selection pass.
SUSPECT_SCORE, SUSPECT_EVIDENCE = 0.5, 20.0
# A cue counts once per distinct matching word in a text, capped at this value for positives.
MAX_TERM_FREQUENCY = 4
# How far the corrected loss may fall below zero, as a fraction of the prior (itself an estimate).
TOLERANCE = 0.15
_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5
_POOLING = 0.05
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_FEATURE_DTYPE = np.dtype([("cue", np.int32), ("value", np.float32)])


def _extract_words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    return Words.of(
        to_binary_array(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
            offsets,
        )
    )


def _extract_word_forms(words: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Return word ids and, indexed by id, each lowercased word and its prefixes (or null)."""
    encoded = words.view(pa.string()).dictionary_encode()
    # The trailing space distinguishes a whole word from a prefix of a longer one.
    whole_words = pc.binary_join_element_wise(
        pc.utf8_lower(encoded.dictionary), "", " "
    )
    stems = [pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS]
    proper_prefixes = [
        pc.if_else(pc.equal(stem, whole_words), None, stem) for stem in stems
    ]
    return encoded.indices.to_numpy(), [whole_words, *proper_prefixes]


class Cue(NamedTuple):
    """A term feature, scaled by ``trust``. ``floor`` is its minimum length normalization factor."""

    spelling: str
    trust: float
    floor: float

    @classmethod
    def judged(cls, term: str, evidence: float, precision: float) -> "Cue":
        """Build a cue. Low-confidence cues get no floor, as they occur by chance in long texts."""
        is_confident = evidence >= SURE_EVIDENCE and precision >= SURE_PRECISION
        return cls(term, 1 - (0.9 * MIN_EVIDENCE / evidence) ** 2, 0.2 * is_confident)


@dataclass(frozen=True)
class _Features:
    """A sparse text-by-cue matrix in coordinate (COO) format, in row-major order."""

    text: np.ndarray
    cue: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, matrix: "np.ndarray | _Features") -> "_Features":
        if isinstance(matrix, np.ndarray):
            return cls(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)
        return matrix

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return (
            np.bincount(self.text, self.value * weights[self.cue], self.shape[0]) + bias
        )

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate ``margin_grads`` to the weights and the bias (last element)."""
        weight_grads = np.bincount(
            self.cue, self.value * margin_grads[self.text], self.shape[1]
        )
        return np.append(weight_grads, margin_grads.sum())


class _CueTable:
    """Cues stored as arrays for vectorized lookup across a batch of texts."""

    def __init__(self, cues: list[Cue]) -> None:
        self.spellings = pa.array([cue.spelling for cue in cues], pa.string())
        self.trust = np.array([cue.trust for cue in cues])
        self.floor = np.array([cue.floor for cue in cues])
        self.possible = np.zeros((32, 32, 32), bool)
        for cue in cues:
            self.possible[tuple(byte & 31 for byte in cue.spelling.encode()[:3])] = True

    def _beginning_like(self, words: Words) -> np.ndarray:
        """Prefilter words by their first three bytes, using the low five bits to ignore case."""
        a, b, c = (
            words.data.take(words.starts + offset, mode="clip") for offset in range(3)
        )
        return np.flatnonzero(
            self.possible[a & 31, b & 31, c & 31] | ((a | b | c) > 127)
        )

    def features(self, texts: pa.Array) -> _Features:
        """Compute the log-scaled, length-normalized frequency of each cue in each text."""
        words = _extract_words(texts)
        candidates = self._beginning_like(words)
        word_ids, forms = _extract_word_forms(words.passages(candidates, 1))
        form_cue_ids = (
            pc.index_in(pa.concat_arrays(forms), self.spellings)
            .fill_null(-1)
            .to_numpy()
        )
        matches = form_cue_ids.reshape(len(forms), -1)[:, word_ids]
        form_idx, candidate_idx = np.nonzero(matches >= 0)
        pairs = (
            segment_ids(words.counts)[candidates[candidate_idx]] << 32
            | matches[form_idx, candidate_idx]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        text_idx = pairs >> 32
        cue_ids = pairs & 0xFFFFFFFF
        length_norm = np.maximum(
            300 / (words.counts[text_idx] + 100), self.floor[cue_ids]
        )
        values = (np.log1p(counts * length_norm) * self.trust[cue_ids]).astype(
            np.float32
        )
        return _Features(text_idx, cue_ids, values, (len(texts), len(self.spellings)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    cues: list[Cue]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        cue_table = _CueTable(self.cues)
        weights = self.weights
        bias = self.bias

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            return _sigmoid(cue_table.features(batch["text"]).margins(weights, bias))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(np.concatenate([*map(score_batch, batches)]))

        return toxicity(sanitize_text(text))


def fit_positive_unlabelled(
    positive: np.ndarray | _Features,
    unlabelled: np.ndarray | _Features,
    prior: float,
    sample_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam; return non-negative weights, then the bias.

    Positives use the logistic loss. Negatives use the sigmoid loss, which is bounded, so the
    difference that estimates their risk cannot diverge. Weights are shrunk towards their mean, more
    strongly with fewer positives. Unlabelled rows are weighted by ``sample_weights``, or uniformly
    by default.
    """
    positive, unlabelled = _Features.of(positive), _Features.of(unlabelled)
    n_positives, n_cues = positive.shape
    sample_weights = (
        np.ones(unlabelled.shape[0]) if sample_weights is None else sample_weights
    )
    sample_weights = sample_weights / sample_weights.sum()
    weights, moment1, moment2 = np.zeros((3, n_cues + 1))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, _STEPS + 1):
        positive_probs, unlabelled_probs = (
            _sigmoid(features.margins(weights[:-1], weights[-1]))
            for features in (positive, unlabelled)
        )
        negative_risk = (
            sample_weights @ unlabelled_probs - prior * positive_probs.mean()
        )
        gradient = unlabelled.gradient(
            sample_weights * unlabelled_probs * (1 - unlabelled_probs)
        )
        gradient -= (
            prior
            * positive.gradient(positive_probs * (1 - positive_probs))
            / n_positives
        )
        if negative_risk < -TOLERANCE * prior:
            gradient = -gradient
        else:
            gradient -= prior * positive.gradient(1 - positive_probs) / n_positives
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        gradient[:-1] += _POOLING / n_positives * (weights[:-1] - weights[:-1].mean())

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * moment1 / (1 - 0.9**step) / scale
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _hash_texts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(sanitize_text().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )


def _sample_distinct_texts(
    texts_df: DataFrame, groups_df: DataFrame, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` distinct texts of lowest hash, one per near-duplicate group."""
    grouped_df = join_lookup(texts_df.select("hash"), groups_df, "hash", "left")
    representatives_df = grouped_df.groupBy(F.coalesce("family", "hash")).agg(
        F.min("hash").alias("hash")
    )
    sample_df = representatives_df.select("hash").orderBy("hash").limit(sample_size)
    return materialize_as_table(
        texts_df.join(F.broadcast(sample_df), "hash", "semi").distinct()
    )


def _held(words: Words, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs as two arrays."""
    pairs = np.sort(segment_ids(words.counts) << 32 | word_ids)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_cue_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _extract_words(batch["text"])
        encoded = words.strings().view(pa.string()).dictionary_encode()
        text_idx, word_ids = _held(words, encoded.indices.to_numpy())
        doc_freqs = np.bincount(word_ids, batch["share"].to_numpy()[text_idx]).astype(
            np.float64
        )
        yield pa.record_batch(
            {"word": pc.utf8_lower(encoded.dictionary), "holders": doc_freqs}
        )


@dataclass(frozen=True)
class _Corpus:
    """The training corpus and its statistics.

    ``rows`` holds ``(text, hash)``, ``texts`` is the distinct text count, and ``uses`` holds cue
    frequencies as ``(cue, uses)``. In ``size`` and ``uses``, members of near-duplicate ``groups``
    are weighted by their ``shares``.
    """

    rows: DataFrame
    groups: DataFrame
    shares: DataFrame
    texts: int
    size: float
    uses: DataFrame

    @classmethod
    def of(cls, texts_df: DataFrame, groups_df: DataFrame) -> "_Corpus":
        """Count whole words in the texts, then aggregate prefix counts from the vocabulary."""
        hashes_df = materialize_as_table(texts_df.select("hash").distinct())
        weights_df = compute_duplicate_weights(hashes_df, groups_df)
        n_texts, total_weight = (
            with_duplicate_weights(hashes_df, weights_df)
            .agg(F.count("*"), F.sum("share"))
            .first()
        )
        distinct_df = with_duplicate_weights(
            deduplicate_by_key(texts_df, "hash"), weights_df
        ).select("text", "share")
        partial_counts_df = distinct_df.mapInArrow(
            _count_cue_frequencies, "word string, holders double"
        )
        words_df = partial_counts_df.groupBy("word").agg(
            F.sum("holders").alias("holders")
        )
        stems = (
            F.when(F.length("word") >= n, F.substring("word", 1, n))
            for n in STEM_LENGTHS
        )
        cue = F.explode(F.array(F.concat("word", F.lit(" ")), *stems))
        cues_df = words_df.withColumn("cue", cue).filter("cue IS NOT NULL")
        cue_counts_df = materialize_as_table(
            cues_df.groupBy("cue").agg(F.sum("holders").alias("uses"))
        )
        return cls(
            texts_df, groups_df, weights_df, n_texts, total_weight or 0.0, cue_counts_df
        )


def _get_partial_cue_counts(texts_df: DataFrame) -> DataFrame:
    """Compute per-batch term (``uses``) and document (``holders``) counts of candidate cues."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _extract_words(batch["text"])
            word_ids, forms = _extract_word_forms(words.strings())
            text_idx, word_ids = _held(words, word_ids)
            cues = pa.concat_arrays(forms).dictionary_encode()
            form_cue_ids = cues.indices.fill_null(-1).to_numpy().astype(np.int64)
            pairs = form_cue_ids.reshape(len(forms), -1)[:, word_ids] << 32 | text_idx
            pairs, term_freqs = np.unique(pairs[pairs >= 0], return_counts=True)
            cue_ids = pairs >> 32
            sample_weights = batch["share"].to_numpy()[pairs & 0xFFFFFFFF]
            term_freqs = np.bincount(
                cue_ids, np.minimum(term_freqs, MAX_TERM_FREQUENCY) * sample_weights
            ).astype(np.float64)
            doc_freqs = np.bincount(cue_ids, sample_weights).astype(np.float64)
            yield pa.record_batch(
                {"cue": cues.dictionary, "holders": doc_freqs, "uses": term_freqs}
            )

    schema = "cue string, holders double, uses double"
    return texts_df.select("text", "share").mapInArrow(count_cues, schema)


def _drop_redundant_cues(ranked_cues: Iterable[tuple[str, float]]) -> set[str]:
    """Drop cues that extend a higher-ranked cue, or are a prefix of one with the same count."""
    selected: set[str] = set()
    covered: set[tuple[str, float]] = set()
    for cue, positive_count in ranked_cues:
        prefixes = [cue[:length] for length in STEM_LENGTHS]
        if selected.isdisjoint(prefixes) and (cue, positive_count) not in covered:
            selected.add(cue)
            covered.update((prefix, positive_count) for prefix in prefixes)
    return selected


def _select_cues(
    positives_df: DataFrame, corpus: _Corpus, prior: float, min_evidence: float
) -> list[Cue]:
    """Select cues that reach ``min_evidence`` in ``(text, share)`` positives versus the corpus."""
    total_weight = positives_df.agg(F.sum("share")).first()[0]
    if not total_weight or not corpus.size:
        return []
    totals = _get_partial_cue_counts(positives_df).groupBy("cue")
    totals = totals.agg(F.sum("holders").alias("holders"), F.sum("uses").alias("seen"))
    observed = F.col("seen")
    expected = F.greatest("uses", F.lit(1)) * (total_weight / corpus.size)
    evidence = 2 * (observed * F.ln(observed / expected) - observed + expected)
    ranked_df = (
        totals.filter(F.col("holders") >= MIN_EXAMPLES)
        .join(corpus.uses, "cue", "left")
        .filter(
            (observed > expected * max(MIN_PRECISION / prior, 1))
            & (evidence >= min_evidence)
        )
        .orderBy(evidence.desc(), F.length("cue").desc(), "cue")
    )
    candidates = ranked_df.select(
        "cue", "seen", evidence, prior * observed / expected
    ).collect()
    selected = _drop_redundant_cues(row[:2] for row in candidates)
    return [Cue.judged(cue, *stats) for cue, _, *stats in candidates if cue in selected]


def _extract_features(texts_df: DataFrame, cues: list[Cue]) -> DataFrame:
    """Return ``(hash, features)`` for each text, with its sparse cue features packed as binary."""
    cue_table = _CueTable(cues)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = cue_table.features(batch["text"])
            entries = np.empty(len(matrix.cue), _FEATURE_DTYPE)
            entries["cue"], entries["value"] = matrix.cue, matrix.value
            offsets = np.searchsorted(matrix.text, np.arange(len(batch) + 1))
            features = to_binary_array(entries.view(np.int64), offsets)
            yield batch.select(["hash"]).append_column("features", features)

    return texts_df.mapInArrow(featurize_batches, "hash long, features binary")


def _build_feature_matrix(feature_table: pa.Table, n_cues: int) -> _Features:
    data, offsets = flatten_bytes(feature_table["features"].combine_chunks())
    entries = data.view(_FEATURE_DTYPE)
    text_idx = segment_ids(np.diff(offsets) // _FEATURE_DTYPE.itemsize)
    cue_ids = entries["cue"].astype(np.int64)
    values = entries["value"].astype(np.float64)
    return _Features(text_idx, cue_ids, values, (len(feature_table), n_cues))


def _fit(
    positives_df: DataFrame,
    corpus: _Corpus,
    cues: list[Cue],
    prior: float,
    block_texts: int,
) -> ToxicityModel:
    positive = _build_feature_matrix(
        _extract_features(repartition_small_scan(positives_df), cues)
        .toArrow()
        .sort_by("features"),
        len(cues),
    )

    def fit_block(block: pa.Table) -> pa.Table:
        # Collapse texts with identical features into one weighted row; most have no cues at all.
        rows = (
            block.group_by("features").aggregate([("share", "sum")]).sort_by("features")
        )
        unlabelled = _build_feature_matrix(rows, positive.shape[1])
        sample_weights = rows["share_sum"].to_numpy()
        weights = fit_positive_unlabelled(positive, unlabelled, prior, sample_weights)
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    block_id = F.pmod("hash", F.lit(-(-corpus.texts // block_texts)))
    features_df = with_duplicate_weights(
        _extract_features(corpus.rows, cues).distinct(), corpus.shares
    )
    features_df = features_df.withColumn("block", block_id)
    blocks = features_df.repartition(
        get_shuffle_partitions(features_df), "block"
    ).groupBy("block")
    block_weights_df = blocks.applyInArrow(fit_block, "place long, weight double")
    # Average as decimals so the result does not depend on summation order.
    mean_weight = (
        F.avg(F.col("weight").cast("decimal(20, 12)")).cast("double").alias("weight")
    )
    weights = (
        block_weights_df.groupBy("place")
        .agg(mean_weight)
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )
    return ToxicityModel(cues, weights[:-1], weights[-1])


def _train(
    toxic_df: DataFrame,
    corpus: _Corpus,
    prior: float,
    max_examples: int,
    block_texts: int,
) -> ToxicityModel:
    positives_df = _sample_distinct_texts(toxic_df, corpus.groups, max_examples)
    unit_weight_df = repartition_small_scan(positives_df).withColumn(
        "share", F.lit(1.0)
    )
    cues = _select_cues(unit_weight_df, corpus, prior, MIN_EVIDENCE)
    if not cues:
        return ToxicityModel([], np.zeros(0), np.log(prior / (1 - prior)))
    initial_model = _fit(positives_df, corpus, cues, prior, block_texts)
    pseudo_positives_df = corpus.rows.filter(initial_model.score() >= SUSPECT_SCORE)
    augmented_df = materialize_as_table(
        positives_df.unionByName(pseudo_positives_df).distinct()
    )
    augmented_df = with_duplicate_weights(
        repartition_small_scan(augmented_df),
        compute_duplicate_weights(augmented_df, corpus.groups),
    )
    cues = _select_cues(augmented_df, corpus, prior, SUSPECT_EVIDENCE)
    return (
        _fit(positives_df, corpus, cues, prior, block_texts) if cues else initial_model
    )


def train_toxicity(
    positives_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    block_texts: int = TEXTS_PER_BLOCK,
) -> ToxicityModel:
    """Train on the ``text`` of toxic documents and of a corpus whose toxic fraction is ``prior``.

    At most ``max_examples`` positives are sampled, by hash. All pseudo-positives and the whole
    corpus are used, with about ``block_texts`` texts per task. Exact duplicates and near-duplicate
    groups count once, null text is treated as empty, and other columns are ignored. If no cues are
    selected, for example when an input is empty, every text is scored as the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior is a share between 0 and 1")
    toxic_df = materialize_as_table(_hash_texts(positives_df))
    texts_df = _hash_texts(repartition_small_scan(unlabelled_df.select("text")))
    corpus = _Corpus.of(texts_df, group_near_duplicates(texts_df.unionByName(toxic_df)))
    return _train(toxic_df, corpus, prior, max_examples, block_texts)


def _estimate_toxic_prior(
    documents_df: DataFrame, labels_df: DataFrame, groups_df: DataFrame
) -> float:
    """Return the Laplace-smoothed label mean, counting duplicates once as the corpus does."""
    hashes_df = documents_df.select("doc_id", F.xxhash64(sanitize_text()).alias("hash"))
    labelled_df = labels_df.select("doc_id", "toxic").filter("toxic IS NOT NULL")
    grouped_df = join_lookup(
        labelled_df.distinct().join(hashes_df, "doc_id", "left"),
        groups_df,
        "hash",
        "left",
    )
    mean_label = F.avg((F.col("toxic") == 1).cast("decimal(9, 8)")).alias("verdict")
    group_labels_df = grouped_df.groupBy(
        F.coalesce("family", "hash", F.xxhash64("doc_id"))
    ).agg(mean_label)
    label_sum, n_groups = group_labels_df.agg(F.sum("verdict"), F.count("*")).first()
    return (float(label_sum or 0) + 1) / (n_groups + 2)


def train_on_labels(documents_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Train with the documents labelled 1 in ``labels_df`` (``doc_id``, ``toxic``) as positives.

    The labels are assumed to cover a representative sample, so their smoothed mean is the prior.
    Labels of 0 affect only the prior, and null labels are ignored. Each group of duplicates or
    near-duplicates counts once in the prior.
    """
    toxic_ids_df = labels_df.filter("toxic = 1").select("doc_id")
    toxic_df = materialize_as_table(
        _hash_texts(join_narrow(documents_df, toxic_ids_df, "doc_id", "semi"))
    )
    texts_df = _hash_texts(repartition_small_scan(documents_df.select("text")))
    corpus = _Corpus.of(texts_df, group_near_duplicates(texts_df))
    prior = _estimate_toxic_prior(documents_df, labels_df, corpus.groups)
    return _train(toxic_df, corpus, prior, MAX_EXAMPLES, TEXTS_PER_BLOCK)


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``, preserving all columns."""
    return documents_df.filter(model.score() < threshold)
