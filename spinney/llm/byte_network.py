"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks that cover all of it. Every chunk passes through a 1D
convolution, max pooling and a hidden layer, and the chunk features are mean-pooled to predict one
probability per text. The model is language-agnostic and needs no tokenizer.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from spinney.llm.documents import sample_labelled_texts, materialize, text_bytes
from spinney.llm.tasks import counts_to_offsets, positions_within_runs, make_sliced_udf
from spinney.shipping import ship_package
from spinney.storage import checkpoint, temporary_scratch

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_WIDTH = 4
N_FILTERS = 32
N_HIDDEN = 32
MAX_TRAINING_ROWS = 4000
SHARD_BYTES = 1 << 24

_PAD_ID = 256
_CHUNKS_PER_BATCH = 16
_TRAIN_BATCH_SIZE = 8
_MIN_SHARDS, _MAX_SHARDS = 4, 64
_STEPS_PER_ROUND = 40


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights and forward pass. ``filters`` is indexed by (kernel position, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, with shape (positions, chunks, filters)."""
        bytes_by_position = chunks.T
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        activations = self.filters[0].take(bytes_by_position[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            activations += self.filters[offset].take(
                bytes_by_position[offset : offset + n_positions], axis=0
            )
        return activations

    def combine(
        self, pooled: np.ndarray, n_chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute chunk features, text features and text probabilities from max-pooled activations."""
        chunk_features = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        text_features = (
            np.add.reduceat(
                chunk_features, counts_to_offsets(n_chunks)[:-1], dtype=np.float64
            )
            / n_chunks[:, None]
        )
        return (
            chunk_features,
            text_features,
            (1 + np.tanh((text_features @ self.output + self.output_bias) / 2)) / 2,
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        data, starts, n_chunks = _compute_chunk_layout(texts)
        pooled = [
            self.responses(
                _extract_chunks(
                    data, starts[batch_start : batch_start + _CHUNKS_PER_BATCH]
                )
            ).max(axis=0)
            for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH)
        ]
        return self.combine(np.concatenate(pooled), n_chunks)[2]


def train_byte_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    steps: int = 600,
    seed: int = 1234,
) -> ByteNetwork:
    """Train on the full text of at most ``max_rows`` labelled documents, reproducibly on any cluster.

    The texts stay sharded on the executors. In each round, every shard runs Adam locally and the
    weights are then averaged, so the driver holds under a megabyte per shard. Text is the only feature;
    for duplicate ids, the lexicographically smallest text is used. ``labels`` has ``doc_id`` and ``label``
    columns. If there are no valid labels, every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        filters=rng.normal(0, 0.1, (FILTER_WIDTH, _PAD_ID + 1, N_FILTERS)),
        hidden=rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        hidden_bias=np.full(N_HIDDEN, 0.1),
        output=np.zeros(N_HIDDEN),
        output_bias=np.zeros(1),
    )
    # Optimizer state: the weights, followed by Adam's first and second moment estimates.
    state = np.pad(_flatten_weights(network.weights())[None], [(0, 2), (0, 0)])
    shapes = [weights.shape for weights in network.weights()]
    ship_package(docs.sparkSession)
    with temporary_scratch(docs.sparkSession):
        shards = _build_training_shards(
            sample_labelled_texts(docs, labels, label, max_rows)
        )
        for done in range(0, steps, _STEPS_PER_ROUND):
            train = partial(_train_shard, state, shapes, done, steps, seed)
            results = (
                shards.mapInArrow(train, "shard long, n_rows long, state binary")
                .toArrow()
                .sort_by("shard")
            )
            if not len(results):
                break
            shard_states = [
                np.frombuffer(buffer, np.float32).reshape(state.shape)
                for buffer in results["state"].to_pylist()
            ]
            state = np.average(
                shard_states, axis=0, weights=results["n_rows"].to_numpy()
            ).astype(np.float32)
    return _unflatten_weights(state[0], shapes)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability of label 1, without a shuffle.

    Each text is processed in full, in bounded memory. A null or empty text is scored as a single
    chunk of padding. Rows are scored independently, regardless of their ids.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts.to_pylist()))

    return docs.withColumn(
        "score",
        make_sliced_udf(docs.sparkSession, lambda: score_batch, "double")(text_bytes()),
    )


def _build_training_shards(examples: DataFrame) -> DataFrame:
    """Hash-partition examples into ``shard``, ``text`` and ``label`` rows, one partition per shard, sorted by id."""
    sample = materialize(
        examples.groupBy("doc_id", "label").agg(F.min(text_bytes()).alias("text"))
    )
    n_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = min(max(n_bytes // SHARD_BYTES + 1, _MIN_SHARDS), _MAX_SHARDS)
    sharded = sample.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
    return checkpoint(
        sharded.repartitionById(n_shards, "shard").sortWithinPartitions("doc_id")
    )


def _train_shard(
    state: np.ndarray,
    shapes: list[tuple],
    done: int,
    steps: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one round of Adam on a shard after step ``done``; the learning rate decays to zero over ``steps``."""
    if not (record_batches := list(batches)):
        return
    table = pa.Table.from_batches(record_batches)
    state = state.copy()
    weights, first_moment, second_moment = state
    network = _unflatten_weights(weights, shapes)
    shard = table["shard"][0].as_py()
    rng = np.random.default_rng([seed, shard, done])
    for step in range(done + 1, min(done + _STEPS_PER_ROUND, steps) + 1):
        batch_indices = rng.choice(
            len(table), min(_TRAIN_BATCH_SIZE, len(table)), replace=False
        )
        chunked_texts = [
            _extract_chunks(*_compute_chunk_layout([table["text"][index].as_py()])[:2])
            for index in batch_indices
        ]
        gradients = _flatten_weights(
            compute_gradients(
                network, chunked_texts, table["label"].to_numpy()[batch_indices]
            )
        )
        first_moment += 0.1 * (gradients - first_moment)
        second_moment += 0.01 * (gradients**2 - second_moment)
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    yield pa.record_batch(
        {"shard": [shard], "n_rows": [len(table)], "state": [state.tobytes()]}
    )


def _flatten_weights(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays, axis=None, dtype=np.float32)


def _unflatten_weights(weights: np.ndarray, shapes: list[tuple]) -> ByteNetwork:
    """Invert :func:`_flatten_weights`, using views that reflect in-place updates to ``weights``."""
    parts = np.split(weights, np.cumsum([np.prod(shape) for shape in shapes[:-1]]))
    return ByteNetwork(*map(np.reshape, parts, shapes))


def compute_gradients(
    network: ByteNetwork, chunked_texts: Sequence[np.ndarray], targets: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients of the mean log loss. Max pooling backpropagates only to each filter's argmax position."""
    chunks = np.concatenate(chunked_texts)
    n_chunks = np.array([len(text_chunks) for text_chunks in chunked_texts])
    argmax_positions, pooled = (
        np.zeros((len(chunks), N_FILTERS), dtype)
        for dtype in (np.int16, network.filters.dtype)
    )
    for batch_start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        activations = network.responses(chunks[batch])
        argmax_positions[batch], pooled[batch] = activations.argmax(
            axis=0
        ), activations.max(axis=0)
    chunk_features, text_features, probabilities = network.combine(pooled, n_chunks)

    grad_logits = (probabilities - targets) / len(chunked_texts)
    grad_hidden = (
        np.repeat(grad_logits / n_chunks, n_chunks)[:, None]
        * network.output
        * (chunk_features > 0)
    )
    grad_pooled = grad_hidden @ network.hidden.T
    grad_filters = np.zeros_like(network.filters)
    for offset in range(FILTER_WIDTH):
        byte_values = np.take_along_axis(chunks, argmax_positions + offset, axis=1)
        np.add.at(
            grad_filters[offset], (byte_values, np.arange(N_FILTERS)), grad_pooled
        )
    return [
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        text_features.T @ grad_logits,
        grad_logits.sum(keepdims=True),
    ]


def _compute_chunk_layout(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded, concatenated texts, the chunk start offsets and the chunk count per text.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    sizes = np.array([len(text) for text in texts])
    padded_sizes = np.maximum(sizes, CHUNK_BYTES)
    offsets = counts_to_offsets(padded_sizes)
    data = np.full(offsets[-1], _PAD_ID, np.uint16)
    for text, offset in zip(texts, offsets, strict=False):
        data[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
    n_chunks = -(-(padded_sizes - CHUNK_BYTES) // CHUNK_STRIDE) + 1
    relative_starts = np.minimum(
        positions_within_runs(n_chunks) * CHUNK_STRIDE,
        np.repeat(padded_sizes - CHUNK_BYTES, n_chunks),
    )
    return data, np.repeat(offsets[:-1], n_chunks) + relative_starts, n_chunks


def _extract_chunks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return sliding_window_view(data, CHUNK_BYTES)[starts]
