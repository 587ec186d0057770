"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Based on McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each shard of the
training examples runs online updates in its own task, and the shards' optimizer states are averaged
after every epoch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.kernels.arrays import (
    RaggedArray,
    ngram_hashes,
    lengths_to_offsets,
    run_offsets,
    slice_hashes,
    word_hashes,
)
from martwright.llm.rows import encode_utf8
from martwright.llm.runtime import batch_by_size, map_groups, store, distribute_package
from martwright.storage.scratch import scratch_scope

MAX_EXAMPLES = 20_000

_EXAMPLES_PER_SHARD = 2000
_TEXT_BYTES_PER_SHARD = 16 << 20
_TEXT_BYTES_PER_BATCH = 1 << 19
# State deltas are quantized to integer multiples of this step so their sum is order-independent.
_STATE_QUANTIZATION_STEP = 2.0**-32

_REPEAT_TOKEN_HASH = word_hashes([b"<ditto>"]).values[0]
_SPACE, _WORD, _SIGN = range(3)
_BYTE_CLASS_TABLE = bytes(
    (
        _SPACE
        if byte.isspace()
        else _WORD if byte.isalnum() or not byte.isascii() else _SIGN
    )
    for byte in (bytes([code]) for code in range(256))
)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` is ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Counts of word n-grams up to ``max_order``, hashed into ``2 ** bits`` columns.

    A run of punctuation counts as a token and case is preserved, since both help identify
    low-quality text. A token equal to the previous one is replaced by a special repeat token, so
    repetition is detected regardless of the word. Counts are L2-normalized. An extra final column
    is the intercept, which is 1 for every text.
    """

    bits: int = 20
    max_order: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 24:
            raise ValueError("The weights are broadcast, so 24 bits are the most")

    @property
    def width(self) -> int:
        """The number of feature columns, including the intercept."""
        return (1 << self.bits) + 1

    def of(self, texts: Sequence[bytes]) -> SparseRows:
        """Return one sparse feature vector per text."""
        tokens = _word_and_punctuation_hashes(texts)
        row_indices = tokens.owners
        row_shift = self.bits + 1
        tokens.values[1:][
            (np.diff(tokens.values) == 0) & (np.diff(row_indices) == 0)
        ] = _REPEAT_TOKEN_HASH
        entries = [np.arange(len(texts)) << row_shift | self.width - 1]
        for order in range(1, self.max_order + 1):
            columns = (
                ngram_hashes(tokens.values, order) >> np.uint64(64 - self.bits)
            ).view(np.int64)
            start_rows = row_indices[: len(columns)]
            end_rows = row_indices[order - 1 :]
            entries.append((start_rows << row_shift | columns)[start_rows == end_rows])
        entries = np.sort(np.concatenate(entries))

        runs = run_offsets(entries)
        entries = entries[runs[:-1]]
        values = np.diff(runs).astype(np.float64)
        offsets = run_offsets(entries >> row_shift)
        norms = np.sqrt(np.maximum(np.add.reduceat(values**2, offsets[:-1]) - 1, 1))
        values /= np.repeat(norms, np.diff(offsets))
        values[offsets[1:] - 1] = 1
        return SparseRows(
            offsets, (entries & (1 << row_shift) - 1).astype(np.int32), values
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: learning rate ``alpha / (beta + sqrt(n))``, regularization and iterations."""

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    passes_per_epoch: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients ``z`` and squared gradients ``n``."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one example. It holds ``z`` and ``n`` for each column."""
        z, n = state[columns].T
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[columns] = np.column_stack([z + gradient - sigma * weights, new_n])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained model. ``examples`` is the training set size; if it is 0, every score is 0.5."""

    features: NgramHasher
    weights: np.ndarray
    examples: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability of label 1, predicted from the full ``text``.

        An existing ``score`` column is replaced. Null and empty texts are scored by the intercept
        alone, and duplicate rows get equal scores. Empty input gives empty output. No shuffle is
        needed.
        """
        distribute_package(documents.sparkSession)
        features = self.features
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for batch in batch_by_size(
                (text.as_py() for text in texts), len, _TEXT_BYTES_PER_BATCH
            ):
                offsets, columns, values = features.of(batch)
                margins.append(
                    np.add.reduceat(weights.value[columns] * values, offsets[:-1])
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        # Mark the UDF nondeterministic so a filter on the score doesn't evaluate it twice.
        return documents.withColumn(
            "score", predict_proba.asNondeterministic()(encode_utf8("text"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet folder."""
        row = (
            self.features.bits,
            self.features.max_order,
            self.examples,
            self.weights.tobytes(),
        )
        schema = "bits int, max_order int, examples long, weights binary"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(
            NgramHasher(row.bits, row.max_order),
            np.frombuffer(row.weights),
            row.examples,
        )


@scratch_scope()
def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    features: NgramHasher = NgramHasher(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    At most ``max_examples`` labels are sampled by a hash of the id, which bounds the broadcast side
    of the join. Labels that are null, not 0 or 1, or have no matching document are ignored, and
    duplicate rows count once. Null text is treated as empty. The model doesn't depend on how the
    input is partitioned.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int")
    ).distinct()
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(
        max_examples
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("content"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").distinct()
    examples = store(
        examples.select(F.xxhash64("*").alias("turn"), "content", "quality")
    )

    count, total_bytes = examples.agg(
        F.count("*"), F.zeroifnull(F.sum(F.length("content")))
    ).first()
    num_shards = max(
        1, count // _EXAMPLES_PER_SHARD, -(-total_bytes // _TEXT_BYTES_PER_SHARD)
    )
    sharded = examples.withColumn("shard", F.pmod("turn", F.lit(num_shards)))
    state = np.zeros((features.width, 2))
    for _ in range(ftrl.epochs if count else 0):
        broadcast_state = documents.sparkSession.sparkContext.broadcast(state)
        train_shard = partial(_train_shard, features, ftrl, broadcast_state)
        deltas = map_groups(
            sharded, ["shard"], train_shard, "feature int, z long, n long"
        )
        indices, *delta_sums = deltas.groupBy("feature").sum("z", "n").toArrow().columns
        state[indices.to_numpy()] += (
            np.column_stack(delta_sums) * _STATE_QUANTIZATION_STEP / num_shards
        )
        broadcast_state.destroy()
    return QualityModel(features, ftrl.weights(*state.T), count)


def _train_shard(
    features: NgramHasher, ftrl: FtrlConfig, start: Broadcast, shard: pa.Table
) -> tuple:
    """Train on one shard and return the changed feature indices and their quantized deltas."""
    shard = shard.sort_by("turn")
    rows = []
    for batch in batch_by_size(
        shard["content"].to_pylist(), len, _TEXT_BYTES_PER_BATCH
    ):
        offsets, columns, values = features.of(batch)
        rows += zip(np.split(columns, offsets[1:-1]), np.split(values, offsets[1:-1]))
    state = start.value.copy()
    for _ in range(ftrl.passes_per_epoch):
        for (columns, values), label in zip(rows, shard["quality"].to_pylist()):
            ftrl.update(state, columns, values, label)
    state -= start.value
    changed = np.flatnonzero(state.any(axis=1))
    return (
        changed,
        *np.rint(state[changed] / _STATE_QUANTIZATION_STEP).astype(np.int64).T,
    )


def _word_and_punctuation_hashes(texts: Sequence[bytes]) -> RaggedArray:
    content = b" ".join(texts)
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASS_TABLE), np.uint8)
    runs = run_offsets(byte_classes)
    token_runs = np.flatnonzero(byte_classes[runs[:-1]] != _SPACE)
    starts = runs[token_runs]
    ends = runs[token_runs + 1]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return RaggedArray(
        slice_hashes(content, starts, ends), np.searchsorted(starts, text_starts)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
