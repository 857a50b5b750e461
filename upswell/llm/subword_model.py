"""Text classifier using averaged hashed subword embeddings and a linear softmax (based on Joulin et al., 2017)."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np

BUCKET_BITS = 17

_EMBEDDING_DIM = 16
_MAX_SUBWORD_CHARS = 4
_CHARS_PER_CHUNK = 1 << 16
_OTHER, _MARK, _LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_EPOCHS = 3
_MIN_STEPS = 4000
_LEARNING_RATE = 2.0


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (char_classes.get(category, _OTHER) for category in categories), np.uint8
    )


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash bucket of each character n-gram of length 2 to 4, or an empty array if there are no letters.

    The text is lowercased, and consecutive non-word characters are collapsed into a single separator.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table().take(codes)
    if char_classes.max() != _LETTER:
        return codes[:0]
    in_word = char_classes != _OTHER
    codes = (codes * in_word).compress(
        in_word | np.append(True, in_word[:-1])
    ) + np.uint32(1)
    hashes, buckets = codes * _HASH_MULTIPLIER, []
    for length in range(2, _MAX_SUBWORD_CHARS + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ codes[length - 1 :]
        ) * _HASH_MULTIPLIER
        buckets.append(hashes >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(buckets)


@dataclass(frozen=True)
class SubwordModel:
    """Model weights (about 8 MB regardless of corpus size) and calibration parameters.

    Averaging discards the amount of evidence, so logits are scaled by ``sharpness * min(count, longest) ** growth``,
    where ``count`` is the number of subwords. Scores below ``threshold`` are unreliable.
    Unseen subwords have a zero embedding, which pulls the scores for an unknown script towards uniform.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    longest: int = 1
    threshold: float = 0.5

    def predict(self, text: str) -> tuple[str | None, float]:
        """Return the full text's top label and its probability, or ``(None, 0.0)`` with no letters or no labels."""
        embedding_sum, count = np.zeros(_EMBEDDING_DIM), 0
        for offset in range(0, len(text), _CHARS_PER_CHUNK):
            buckets = hash_subwords(text[offset : offset + _CHARS_PER_CHUNK])
            embedding_sum = embedding_sum + _sum_embeddings(self.embeddings, buckets)
            count = count + len(buckets)
        if not count or not self.labels:
            return None, 0.0
        probabilities = _softmax(
            embedding_sum / count @ self.weights * self.scale(count)
        )
        best_index = probabilities.argmax()
        return self.labels[best_index], float(probabilities[best_index])

    def scale(self, counts: np.ndarray | int) -> np.ndarray:
        return self.sharpness * np.minimum(counts, self.longest) ** self.growth


def train(examples: Sequence[tuple[str, str]], seed: int) -> SubwordModel:
    """Train on (label, text) pairs using SGD with a batch size of one and linear learning rate decay."""
    labels = tuple(sorted({label for label, _ in examples}))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1, (_EMBEDDING_DIM, len(labels))).astype(np.float32)
    encoded = _encode_examples(examples, labels)
    num_steps = max(_EPOCHS * len(encoded), _MIN_STEPS) if encoded else 0
    for step, index in enumerate(rng.permutation(num_steps) % max(len(encoded), 1)):
        label_id, buckets = encoded[index]
        hidden = _sum_embeddings(embeddings, buckets) / len(buckets)
        error = _softmax(hidden @ weights)
        error[label_id] -= 1
        error *= _LEARNING_RATE * (1 - step / num_steps)
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        embeddings[unique_buckets] -= np.outer(
            counts.astype(np.float32) / len(buckets), weights @ error
        )
        weights -= np.outer(hidden, error) / len(buckets) ** 0.5
    return SubwordModel(labels, embeddings, weights)


def calibrate(
    model: SubwordModel, examples: Sequence[tuple[str, str]], precision: float
) -> SubwordModel:
    """Fit the logit scale by maximum likelihood on held-out examples and choose a confidence threshold.

    The threshold is the lowest score at which predictions meet the target ``precision``, with a floor of 0.5.
    """
    encoded = _encode_examples(examples, model.labels)
    if not encoded:
        return model
    label_ids, counts = np.array(
        [(label_id, len(buckets)) for label_id, buckets in encoded]
    ).T
    logits = (
        np.array([_sum_embeddings(model.embeddings, buckets) for _, buckets in encoded])
        / counts[:, None]
        @ model.weights
    )
    # Label smoothing keeps the scale finite when every example is classified correctly.
    smoothing = 1 / (len(encoded) + 2)
    targets = np.eye(len(model.labels))[label_ids] * (1 - smoothing) + smoothing / len(
        model.labels
    )

    def predict_proba(candidate: SubwordModel) -> np.ndarray:
        return _softmax(logits * candidate.scale(counts)[:, None])

    candidates = [
        replace(
            model,
            sharpness=float(factor / np.median(counts) ** exponent),
            growth=exponent,
            longest=int(counts.max()),
        )
        for factor, exponent in product(
            np.geomspace(1 / 8, 8, 25), (0.0, 0.25, 0.5, 0.75, 1.0)
        )
    ]
    best_model = max(
        candidates,
        key=lambda candidate: (
            targets * np.log(predict_proba(candidate) + 1e-300)
        ).sum(),
    )
    scores = predict_proba(best_model).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(
        (logits.argmax(axis=1) == label_ids)[order]
    ) >= precision * np.arange(1, len(order) + 1)
    return replace(
        best_model,
        threshold=max(float(scores[order][meets_precision].min(initial=1.0)), 0.5),
    )


def _encode_examples(
    examples: Sequence[tuple[str, str]], labels: tuple[str, ...]
) -> list[tuple[int, np.ndarray]]:
    label_to_id = {label: label_id for label_id, label in enumerate(labels)}
    encoded = (
        (label_to_id[label], hash_subwords(text))
        for label, text in examples
        if label in label_to_id
    )
    return [(label_id, buckets) for label_id, buckets in encoded if len(buckets)]


def _sum_embeddings(embeddings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return np.einsum("ij->j", embeddings.take(buckets, axis=0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
