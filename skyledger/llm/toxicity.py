"""Toxicity scoring with positive-unlabelled (PU) learning.

Features are words and word prefixes, selected if they are significantly more frequent in documents
labelled toxic (the positives) than in the corpus. The corpus is then sharded, each task fits a PU
classifier on one shard plus the positives, and the weights are averaged across shards.

A feature's value is the number of distinct words in the text that match it, divided by the square
root of the text length. This keeps a repeated line, or an isolated word in a long document, from
dominating the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import pu_learning, ragged
from skyledger.llm.frames import select_texts
from skyledger.llm.pu_learning import ENTRY_DTYPE, Examples
from skyledger.llm.words import Words, mix64, hash_values

THRESHOLD = 0.5

MAX_POSITIVES = 50_000
MAX_FEATURES = 2**14
SHARD_DOCUMENTS = 100_000

# Only this many of the positives' most frequent features are counted across the corpus.
_MAX_CANDIDATES = 2**19

# Approximate fraction of the selected features that may be significant only by chance.
_FALSE_DISCOVERY_RATE = 0.05

# Standard errors subtracted for the lower confidence bound on a feature's labelled fraction.
_CONFIDENCE_Z = 2

_PREFIX_LENGTHS = (4, 5, 6, 7)
_USUAL_WORDS, _ADDED_WORDS = 200, 50
_WORD_BYTES = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights, with the bias as the final weight."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each non-null text's toxicity probability. Featureless texts use only the bias."""
        examples = Examples.of(
            *_extract_features(texts, self.features), np.ones(len(texts))
        )
        return examples.scores(self.weights)


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    shard_documents: int = SHARD_DOCUMENTS,
) -> ToxicityModel:
    """Train with documents labelled ``toxic`` = 1 as positives and the whole corpus as unlabelled.

    At most ``max_positives`` positives are used, sampled by a hash of ``doc_id``. ``prior`` is the
    fraction of toxic documents in the corpus. It defaults to ``estimate_prior``, which is the only
    use of negative labels; if there are none, it is inferred from the texts. Duplicate labels count
    a document as positive once, and null labels are ignored. With no positives, the model scores
    every text 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    texts = select_texts(docs)
    toxic_ids = labels.where(F.col("toxic") == 1).select("doc_id").distinct()
    matched_ids = toxic_ids.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = matched_ids.orderBy(F.xxhash64("doc_id")).limit(max_positives).toArrow()
    if not sample.num_rows:
        return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf]))

    sample_ids = F.broadcast(docs.sparkSession.createDataFrame(sample))
    positives = texts.join(sample_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    features, pos_counts, totals = _select_features(positives, texts)
    num_docs = texts.count()
    prior = (
        prior
        or estimate_prior(labels)
        or _infer_prior(pos_counts, totals, sample.num_rows, num_docs)
    )
    positive_vectors = (
        _featurize(positives, features).groupBy("features").count().toArrow()
    )
    broadcast_positives = docs.sparkSession.sparkContext.broadcast(positive_vectors)

    def fit_shard(shard: pa.Table) -> pa.Table:
        examples = _to_examples(broadcast_positives.value), _to_examples(shard)
        weights = pu_learning.fit(*examples, prior, len(features), sample.num_rows)
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    shard_id = F.pmod(
        F.xxhash64("doc_id"), F.lit(num_docs // shard_documents + 1)
    ).alias("shard")
    unlabelled = _featurize(texts, features).groupBy(shard_id, "features").count()
    shard_weights = unlabelled.groupBy("shard").applyInArrow(
        fit_shard, "place long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
    )
    return ToxicityModel(features, mean_weights.sort_by("place")["weight"].to_numpy())


def estimate_prior(labels: DataFrame) -> float | None:
    """Estimate the class prior as the toxic fraction of non-null labels plus one standard error.

    Underestimating the prior is the more harmful error: the model then fits it by missing the toxic
    documents least similar to the positives. The margin shrinks as the number of labels grows.
    Returns None if all labels are toxic, since they then carry no information about the prior.
    """
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    if num_toxic == num_labelled:
        return None
    toxic_rate = num_toxic / (num_labelled + 1)
    return toxic_rate + (toxic_rate * (1 - toxic_rate) / (num_labelled + 1)) ** 0.5


def score_column(model: ToxicityModel) -> F.Column:
    """Return a column expression that scores the toxicity of ``text`` from 0 to 1."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = ragged.rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.scores(batch["text"]) for batch in batches])
        )

    return toxicity(F.coalesce(F.col("text").cast("string"), F.lit("")))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, including duplicates."""
    return select_texts(docs).select("doc_id", score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that have a non-null ``doc_id`` and score below ``threshold``."""
    return docs.where(F.col("doc_id").isNotNull() & (score_column(model) < threshold))


class _Vocabulary:
    """The distinct (``text``, ``word``) pairs of a batch, and the features of each word."""

    def __init__(self, texts: pa.Array):
        words = Words.of(pc.utf8_lower(texts), _WORD_BYTES)
        word_ids, distinct_words = words.numbered()
        pairs = np.sort(ragged.segment_ids(words.bounds) << 32 | word_ids)
        self.text, self.word = np.divmod(pairs[ragged.run_bounds(pairs)[:-1]], 2**32)
        self.lengths = np.diff(words.bounds)

        data, bounds = ragged.flat_bytes(distinct_words)
        prefixes = sliding_window_view(np.pad(data, (0, 8)), 8)[bounds[:-1]].view(
            "<u8"
        )[:, 0]
        # Words shorter than the prefix length get 0 as a placeholder.
        prefix_hashes = [
            mix64(prefixes & np.uint64(256**length - 1)) * (np.diff(bounds) >= length)
            for length in _PREFIX_LENGTHS
        ]
        word_features = np.column_stack(
            [hash_values(distinct_words), *prefix_hashes]
        ).view(np.int64)
        self.features, self._numbers = np.unique(word_features, return_inverse=True)

    def counts(self) -> np.ndarray:
        """Count the (``text``, ``word``) pairs that have each of the ``features``."""
        doc_frequencies = np.repeat(np.bincount(self.word), self._numbers.shape[1])
        return np.bincount(self._numbers.ravel(), doc_frequencies).astype(np.int64)

    def places(self, sorted_features: np.ndarray) -> np.ndarray:
        """Return a row per word of its features' indices in ``sorted_features``, -1 if absent."""
        indices = np.full(len(self.features), -1, np.int32)
        found, found_indices = ragged.find_sorted(sorted_features, self.features)
        indices[found] = found_indices
        return indices[self._numbers]


def _extract_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sparse vector over ``features``, as flat entries and their bounds."""
    vocabulary = _Vocabulary(texts)
    indices = vocabulary.places(features)
    has_feature = (indices >= 0).any(axis=1)[vocabulary.word]
    pairs = (
        vocabulary.text[has_feature, None] << 32 | indices[vocabulary.word[has_feature]]
    )
    pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
    text_indices, feature_indices = np.divmod(pairs, 2**32)
    values = (
        counts
        * np.sqrt(_USUAL_WORDS / (vocabulary.lengths + _ADDED_WORDS))[text_indices]
    )
    entries = np.rec.fromarrays([feature_indices, values], ENTRY_DTYPE)
    return entries, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _featurize(texts: DataFrame, features: np.ndarray) -> DataFrame:
    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches):
            vectors = ragged.as_binary(*_extract_features(batch["text"], features))
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": vectors})

    return texts.mapInArrow(featurize_partition, "doc_id long, features binary")


def _to_examples(vectors: pa.Table) -> Examples:
    vectors = vectors.sort_by("features")
    return Examples.of(
        *ragged.flat_numbers(vectors["features"], ENTRY_DTYPE),
        vectors["count"].to_numpy(),
    )


def _infer_prior(
    pos_counts: np.ndarray, totals: np.ndarray, num_positives: int, num_docs: int
) -> float:
    """Estimate the class prior from positive labels alone.

    For a feature exclusive to toxic documents, the labelled fraction of its occurrences equals the
    label frequency, i.e. the labelled fraction of all toxic documents (Elkan and Noto, 2008). No
    other feature has a higher labelled fraction.
    """
    label_frequency = 1.0
    if len(pos_counts):
        anchor_index = np.argmax(
            (pos_counts - _CONFIDENCE_Z * np.sqrt(pos_counts)) / totals
        )
        label_frequency = pos_counts[anchor_index] / totals[anchor_index]
    return min(num_positives / label_frequency, num_docs) / (num_docs + 1)


def _select_features(positives: DataFrame, texts: DataFrame) -> tuple[np.ndarray, ...]:
    """Select the features that are significantly overrepresented in the positives.

    Returns the sorted features, their counts in the positives and their counts in all texts.
    """

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches):
            vocabulary = _Vocabulary(batch["text"])
            counts = pa.record_batch(
                {"feature": vocabulary.features, "uses": vocabulary.counts()}
            )
            yield counts.filter(vocabulary.features != 0)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidates), np.int64)
        for batch in ragged.rebatch_by_text_size(batches):
            vocabulary = _Vocabulary(batch["text"])
            found, indices = ragged.find_sorted(candidates, vocabulary.features)
            counts[indices] += vocabulary.counts()[found]
        yield pa.record_batch({"feature": candidates, "uses": counts}).filter(
            counts > 0
        )

    def aggregate_counts(df: DataFrame, count_partition) -> DataFrame:
        counts = df.mapInArrow(count_partition, "feature long, uses long")
        return counts.groupBy("feature").agg(F.sum("uses").alias("uses"))

    repeated = aggregate_counts(positives, count_all).where(F.col("uses") > 1)
    top_features = (
        repeated.orderBy(F.desc("uses"), "feature").limit(_MAX_CANDIDATES).toArrow()
    )
    candidates, pos_counts = (
        column.to_numpy() for column in top_features.sort_by("feature").columns
    )
    if not len(candidates):
        return candidates, pos_counts, pos_counts
    totals = (
        aggregate_counts(texts, count_candidates)
        .toArrow()
        .sort_by("feature")["uses"]
        .to_numpy()
    )
    selected = np.sort(_significant_indices(pos_counts, totals))
    return candidates[selected], pos_counts[selected], totals[selected]


def _significant_indices(pos_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the indices of features that pass a likelihood-ratio test with FDR control.

    With very few positives, none may pass the false discovery rate (FDR) correction. In that case,
    fall back to uncorrected tests, since a model without features would filter nothing.
    """
    base_rate = pos_counts.sum() / (totals.sum() + 1)
    rates = pos_counts / (totals + 1e-9)
    llr = pos_counts * np.log(rates / base_rate) + (totals - pos_counts) * np.log(
        (1 - rates) / (1 - base_rate)
    )
    llr[rates <= base_rate] = 0
    top = np.argsort(-llr, kind="stable")[:MAX_FEATURES]
    ranks = np.arange(1, len(top) + 1)
    passing = ranks[llr[top] >= np.log(len(pos_counts) / ranks / _FALSE_DISCOVERY_RATE)]
    return (
        top[: passing[-1]]
        if len(passing)
        else top[llr[top] >= -np.log(_FALSE_DISCOVERY_RATE)]
    )
