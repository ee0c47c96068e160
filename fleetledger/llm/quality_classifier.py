"""Supervised quality classifier based on averaged subword embeddings (Joulin et al., 2017).

A word's embedding is the sum of the learned vectors for its hash and its hashed character n-grams.
A document's embedding is the mean of its word embeddings, which a softmax layer maps to class
probabilities. Mean pooling cannot capture repetition, so a word is replaced with a special marker
token if it repeats the previous word or completes a trigram seen earlier in the text.

Tasks run stochastic gradient descent on shards of a bounded sample, starting from the same initial
weights, and the resulting weights are averaged (Zinkevich et al., 2010). The model size is fixed by
its configuration, so the model is broadcast and scoring requires no shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from fleetledger.llm.arrays import (
    EncodedWords,
    sizes_to_offsets,
    iter_chunks,
    hash_pairs,
    expand_ranges,
    flatten_binary_array,
    reduce_windows,
    split_words,
    enumerate_windows,
)
from fleetledger.llm.frames import doc_id, step, sanitize_text
from fleetledger.sources.workspace import short_lived_steps

_NUM_CLASSES = 2
_REPEAT_NGRAM_WORDS = 3
# Words never contain whitespace, so the marker cannot collide with a real word.
_REPEAT_MARKER = "\t"


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Up to ``max_documents`` labelled documents are sampled by ID hash and split into shards of about
    ``shard_documents``. Each shard runs ``updates`` SGD steps with a linearly decaying ``learning_rate``.
    """

    buckets: int = 1 << 17
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    max_documents: int = 12_000
    shard_documents: int = 1_000
    updates: int = 8_000
    learning_rate: float = 0.5
    seed: int = 0


class QualityModel(NamedTuple):
    """Learned model weights and the character n-gram sizes they were trained with."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    ngram_sizes: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model in ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> QualityModel:
        """Deserialize a model written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on ``labels``, which has columns ``doc_id`` and ``quality`` (0 or 1).

    Labels with a null ID or any other quality value are ignored. Examples are deduplicated by ID,
    using the majority label (1 on a tie) and the lexicographically greatest text. If there are no
    labelled documents, the model scores every document 0.5.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    majority_labels = valid_labels.groupBy(doc_id()).agg(
        (avg("quality") >= 0.5).cast("int").alias("label")
    )
    sampling_hash = xxhash64("doc_id", lit(training.seed))
    with short_lived_steps():
        sample = step(
            majority_labels.orderBy(sampling_hash, "doc_id").limit(
                training.max_documents
            )
        )
        n_shards = max(sample.count() // training.shard_documents, 1)
        examples = (
            docs.select(doc_id(), "text")
            .join(broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
        )
        examples = examples.agg(F.max(sanitize_text()).alias("text")).withColumn(
            "shard", pmod(sampling_hash, lit(n_shards))
        )
        shard_models = examples.groupBy("shard").applyInArrow(
            lambda shard: _fit_shard(shard, training), "shard long, model binary"
        )
        models = [
            QualityModel.from_bytes(content)
            for _, content in sorted(shard_models.collect())
        ]
    if not models:
        return _init_model(training)
    embeddings, outputs, biases, _ = zip(*models)
    return QualityModel(
        *(sum(arrays) / len(models) for arrays in (embeddings, outputs, biases)),
        models[0].ngram_sizes,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on its full text.

    A text with no words has a zero embedding, so its score is determined by the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.to_bytes())
    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        partial(_score_batches, shared=broadcast_model), "doc_id long, score double"
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    text_indices, starts = enumerate_windows(words.bounds, _REPEAT_NGRAM_WORDS)
    ngram_hashes = hash_pairs(
        reduce_windows(words.codes.astype(np.uint64), _REPEAT_NGRAM_WORDS, hash_pairs)[
            starts
        ],
        text_indices.astype(np.uint64),
    )
    # Dictionary encoding assigns IDs in order of first appearance, so an n-gram is new only if its ID exceeds all earlier ones.
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    codes = words.codes.copy()
    codes[
        starts[1:][ngram_ids[1:] <= np.maximum.accumulate(ngram_ids)[:-1]]
        + _REPEAT_NGRAM_WORDS
        - 1
    ] = len(words.distinct)
    _, starts = enumerate_windows(words.bounds, 2)
    codes[starts[words.codes[starts] == words.codes[starts + 1]] + 1] = len(
        words.distinct
    )
    return EncodedWords(
        codes,
        pa.concat_arrays(
            [words.distinct, pa.array([_REPEAT_MARKER], words.distinct.type)]
        ),
        words.bounds,
    )


def _hash_subwords(
    vocabulary: pa.Array, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every whole-word and character n-gram feature in ``vocabulary``."""
    delimited = pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        flatten_binary_array(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    offsets = sizes_to_offsets(pc.utf8_length(delimited).to_numpy())
    vocab_indices = np.arange(len(vocabulary))
    word_indices = [vocab_indices]
    hashes = [EncodedWords(vocab_indices, vocabulary, offsets).hashes()]
    for size in model.ngram_sizes.tolist():
        ngram_word_indices, starts = enumerate_windows(offsets, size)
        word_indices.append(ngram_word_indices)
        hashes.append(reduce_windows(code_points, size, hash_pairs)[starts])
    return np.concatenate(word_indices), np.concatenate(hashes).astype(np.uint32) % len(
        model.embeddings
    )


def _featurize(
    texts: pa.Array, model: QualityModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse feature vector for each text: its distinct hash buckets and their mean-pooling weights."""
    words = _tokenize(texts)
    word_indices, buckets = _hash_subwords(words.distinct, model)
    buckets = buckets[np.argsort(word_indices, kind="stable")]
    feature_counts = np.bincount(word_indices)
    feature_offsets = sizes_to_offsets(feature_counts)
    for start, stop in pairwise(words.bounds):
        codes, word_counts = np.unique(words.codes[start:stop], return_counts=True)
        code_indices, feature_indices = expand_ranges(
            feature_offsets[codes], feature_counts[codes]
        )
        unique_buckets, inverse = np.unique(
            buckets[feature_indices], return_inverse=True
        )
        yield unique_buckets, np.bincount(
            inverse,
            (word_counts / np.sqrt(feature_counts[codes]) / (stop - start))[
                code_indices
            ],
        ).astype(np.float32)


def _init_model(training: TrainingConfig) -> QualityModel:
    output = np.random.default_rng(training.seed).normal(
        size=(training.dimensions, _NUM_CLASSES)
    )
    return QualityModel(
        np.zeros((training.buckets, training.dimensions), np.float32),
        (output / np.linalg.norm(output, axis=0)).astype(np.float32),
        np.zeros(_NUM_CLASSES, np.float32),
        np.array(training.ngram_sizes),
    )


def _fit_shard(shard: pa.Table, training: TrainingConfig) -> pa.Table:
    shard = shard.sort_by("doc_id")
    embeddings, output, bias, _ = model = _init_model(training)
    examples = [
        example
        for chunk in iter_chunks(shard.to_batches())
        for example in _featurize(chunk["text"], model)
    ]
    targets = np.eye(_NUM_CLASSES, dtype=np.float32)[shard["label"].to_numpy()]
    example_indices = np.random.default_rng(training.seed).permutation(
        training.updates
    ) % len(examples)
    for index, learning_rate in zip(
        example_indices,
        np.linspace(training.learning_rate, 0, training.updates, dtype=np.float32),
    ):
        buckets, weights = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = learning_rate * (targets[index] - _softmax(hidden @ output + bias))
        embeddings[buckets] = vectors + np.outer(weights, output @ error)
        output += np.outer(hidden, error) / (1 + hidden @ hidden)
        bias += error
    return pa.table({"shard": shard["shard"][:1], "model": [model.to_bytes()]})


def _score_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = QualityModel.from_bytes(shared.value)
    # The output layer is linear, so it can be applied to the embeddings before they are averaged.
    bucket_logits = (model.embeddings @ model.output).T.astype(np.float64, order="C")
    for chunk in iter_chunks(batches):
        words = _tokenize(chunk["text"])
        word_indices, buckets = _hash_subwords(words.distinct, model)
        norms, lengths = np.sqrt(np.bincount(word_indices)), np.diff(words.bounds)
        text_indices = np.repeat(np.arange(len(chunk)), lengths)
        word_logits = (
            np.bincount(word_indices, class_logits[buckets]) / norms
            for class_logits in bucket_logits
        )
        logit_sums = np.array(
            [
                np.bincount(text_indices, logits[words.codes], len(chunk))
                for logits in word_logits
            ]
        )
        scores = _softmax((logit_sums / np.maximum(lengths, 1)).T + model.bias)[:, 1]
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
