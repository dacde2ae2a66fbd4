"""Weak supervision for text quality: heuristic labelling functions and a label model."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starsift.llm.texts import ODD_MULTIPLIER, Words, flatten_bytes

GOOD, BAD = 1, -1

LOWER, UPPER, DIGIT, FOREIGN, STOP, JOINER, EXCLAMATION, SYMBOL = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER | FOREIGN

_ASCII_CLASSES = {
    string.whitespace: 0,
    string.ascii_lowercase: LOWER,
    string.ascii_uppercase: UPPER,
    string.digits: DIGIT,
    ".,;:?": STOP,
    "'\"()-": JOINER,
    "!": EXCLAMATION,
}
_BYTE_TO_CLASS = {
    ord(character): flag
    for group, flag in _ASCII_CLASSES.items()
    for character in group
}
_BYTE_CLASSES = bytes(
    _BYTE_TO_CLASS.get(byte, SYMBOL if byte < 128 else FOREIGN) for byte in range(256)
)

# The accuracy prior for each labelling function is equivalent to 8 correct votes out of 10.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class WordFeatures:
    """Word-level features for a batch of texts, used by labelling functions and scorers."""

    words: Words
    hashes: np.ndarray
    classes: np.ndarray
    last_class: np.ndarray
    stutters: np.ndarray
    repeats_phrase: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordFeatures:
        """Extract word features from the texts.

        ``stutters`` flags consecutive duplicate words; ``repeats_phrase`` flags repeated trigrams.
        """
        words = Words.lowered(texts)
        classes = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        hashes = words.hashes()
        prev_hashes = words.previous(hashes)
        trigrams = (
            words.previous(prev_hashes) * ODD_MULTIPLIER + prev_hashes
        ) * ODD_MULTIPLIER + hashes
        return cls(
            words,
            hashes,
            np.bitwise_or.reduceat(classes, words.starts),
            classes[words.starts + words.lengths - 1],
            hashes == prev_hashes,
            words.seen_before(trigrams),
        )

    def has(self, class_mask: int) -> np.ndarray:
        """Return a mask of words containing a character from any of the given classes."""
        return self.classes & class_mask > 0

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``, or 0 if it has no words."""
        return self.words.per_text(mask) / np.maximum(self.words.counts, 1)

    @property
    def shouted(self) -> np.ndarray:
        """Mask of all-caps words longer than two bytes."""
        return self.has(UPPER) & ~self.has(LOWER) & (self.words.lengths > 2)


def _vote(
    good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, 0))


def _label_by_plain_words(t: WordFeatures) -> np.ndarray:
    is_word_or_number = t.has(LETTER) & ~t.has(SYMBOL) | t.has(DIGIT)
    plain_ratio = t.share(is_word_or_number & ~t.shouted & ~t.stutters)
    return _vote(good=plain_ratio >= 0.75, bad=plain_ratio < 0.6)


def _label_by_sentence_endings(t: WordFeatures) -> np.ndarray:
    punct_ratio = t.share((t.last_class == STOP) & ~t.stutters)
    return _vote(
        good=punct_ratio >= 0.08, bad=(punct_ratio < 0.02) & (t.words.counts >= 50)
    )


def _label_by_function_words(t: WordFeatures) -> np.ndarray:
    short_ratio = t.share((t.classes == LOWER) & (t.words.lengths <= 3) & ~t.stutters)
    return _vote(
        good=short_ratio >= 0.15, bad=(short_ratio < 0.06) & (t.words.counts >= 50)
    )


def _vocabulary(t: WordFeatures) -> np.ndarray:
    n_distinct = t.words.per_text(~t.words.seen_before(t.hashes))
    return _vote(
        bad=(n_distinct < 2.5 * np.sqrt(t.words.counts)) & (t.words.counts >= 20)
    )


# Each function votes GOOD, BAD or 0 (abstain). Every type of low-quality text triggers several.
LABELLING_FUNCTIONS: dict[str, Callable[[WordFeatures], np.ndarray]] = {
    "plain_words": _label_by_plain_words,
    "sentences": _label_by_sentence_endings,
    "function_words": _label_by_function_words,
    "vocabulary": _vocabulary,
    "symbols": lambda t: _vote(bad=t.share(t.has(SYMBOL)) > 0.25),
    "letterless": lambda t: _vote(
        bad=(t.share(~t.has(LETTER)) > 0.35) & (t.words.counts >= 30)
    ),
    "shouting": lambda t: _vote(bad=t.share(t.shouted) > 0.5),
    "exclaiming": lambda t: _vote(bad=t.share(t.has(EXCLAMATION)) > 0.5),
    "stuttering": lambda t: _vote(bad=t.share(t.stutters) > 0.3),
    "repeated_phrases": lambda t: _vote(bad=t.share(t.repeats_phrase) > 0.5),
}


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    features = WordFeatures.of(texts)
    return np.column_stack(
        [label_fn(features) for label_fn in LABELLING_FUNCTIONS.values()]
    ).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Models each labelling function's accuracy, assuming independent votes given the true label.

    The class prior is uniform and accuracies are at least 0.5. On a mostly clean corpus, this keeps
    the model from either ignoring low-quality texts or mislabelling good texts as low quality.
    """

    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over the distinct vote patterns and their counts."""
        model = cls(np.full(patterns.shape[1], _PRIOR_ACCURACY))
        n_votes = counts @ (patterns != 0) + _PRIOR_VOTES
        for _ in range(_MAX_ITERATIONS):
            n_good = counts * model.posteriors(patterns)
            n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (
                patterns == BAD
            )
            n_correct += _PRIOR_ACCURACY * _PRIOR_VOTES
            prev_model = model
            model = cls(np.maximum(n_correct / n_votes, 0.5))
            if np.abs(model.accuracies - prev_model.accuracies).max() < 1e-9:
                break
        return model

    @property
    def weights(self) -> np.ndarray:
        """The vote weight of each labelling function, in log-odds."""
        return np.log(self.accuracies / (1 - self.accuracies))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each row of votes."""
        return 1 / (1 + np.exp(-(votes @ self.weights)))
