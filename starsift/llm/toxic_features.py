"""Dense text feature extraction for the toxicity model."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.texts import (
    ODD_MULTIPLIER,
    SortedKeyIndex,
    Words,
    flatten_bytes,
    in_range,
    is_one_of,
    segment_sums,
)

# Common insults in English, German, French and Spanish. More are learned from labelled documents.
SEED_INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass filth fool freak garbage idiot
    idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash worthless
    abschaum arschloch depp dummkopf mistkerl trottel versager vollidiot
    abruti connard crétin imbécile minable ordure salaud
    cabrón escoria estúpido gilipollas idiota imbécil pendejo
"""

# Second-person words in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros eres
"""

# Leetspeak digits and symbols, aligned with the letters they replace.
LEET_SUBSTITUTIONS = (
    b"013457@$!",
    b"oieastasi",
)

STEM_BYTES = (4, 5, 7)
EVIDENCE_TIERS = (3.0, 7.0, 14.0, 28.0)
PROXIMITY_WORDS = 5

# A hit is a word that matches the lexicon. Each tier counts hits with at least that much evidence.
FEATURE_NAMES = (
    *(f"distinct_hits_from_{tier:g}" for tier in EVIDENCE_TIERS),
    *(f"hit_density_from_{tier:g}" for tier in EVIDENCE_TIERS),
    "total_evidence",
    "recurring_stem_evidence",
    "seed_density",
    "second_person_density",
    "addressed_hits",
    "second_person_proximity",
    "obfuscation_rate",
    "obfuscated_hits",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "log_words",
)

_LEET_TRANSLATION = bytes.maketrans(*LEET_SUBSTITUTIONS)
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


@dataclass(frozen=True)
class NormalizedWords:
    """Lowercased words for a batch of texts, with leetspeak substitutions reversed."""

    words: Words
    hashes: np.ndarray
    obfuscated: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedWords:
        """Tokenize and normalize the texts.

        A symbol is part of a word only if it directly precedes a letter, as in ``$cum`` or ``id!ot``.
        """
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        # Typographic quotes, dashes and similar are three-byte UTF-8 sequences starting with 0xE2.
        typographic_indices = np.flatnonzero(data == 0xE2)[:, None] + np.arange(3)
        is_letter = in_range(data, "a", "z") | (data >= 0x80)
        is_letter[typographic_indices] = False
        before_letter = np.append(is_letter, False)
        before_letter[offsets] = False
        is_leet = (
            in_range(data, "0", "9") | is_one_of(data, b"@$!*") & before_letter[1:]
        )

        translated = np.frombuffer(
            data.tobytes().translate(_LEET_TRANSLATION), np.uint8
        )
        words = Words.find(translated, offsets, is_letter | is_leet)
        leet_word_indices = (
            words.starts.searchsorted(np.flatnonzero(is_leet), "right") - 1
        )
        leet_counts = np.bincount(leet_word_indices, minlength=len(words.starts))
        return cls(
            words, words.hashes(), (leet_counts > 0) & (leet_counts < words.lengths)
        )

    def terms(self) -> list[np.ndarray]:
        """Hash each word and its prefix stems, which match inflected forms. 0 means no term."""
        prefixes = self.words.first_bytes()
        lengths = self.words.lengths
        stems = [
            (prefixes & (1 << 8 * size) - 1) * (lengths >= size) for size in STEM_BYTES
        ]
        return [self.hashes, *(stem * ODD_MULTIPLIER for stem in stems)]


class Lexicon:
    """Seed insults and learned terms, each weighted by its evidence of toxicity."""

    def __init__(self, terms: np.ndarray, evidence: np.ndarray) -> None:
        selected = np.flatnonzero(evidence >= EVIDENCE_TIERS[0])
        order = selected[np.argsort(terms[selected])]
        self._terms = SortedKeyIndex(terms[order])
        self._evidence = np.minimum(evidence[order], EVIDENCE_TIERS[-1])
        self._seeds, self._second_person = (
            SortedKeyIndex(np.sort(NormalizedWords.of(pa.array([word_list])).hashes))
            for word_list in (SEED_INSULTS, SECOND_PERSON)
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a feature row per text, in ``FEATURE_NAMES`` order. Empty texts get all zeros."""
        normalized = NormalizedWords.of(texts)
        words = normalized.words
        text_indices = normalized.words.owners
        n_words = np.maximum(words.counts, 1)

        def sum_by_text(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_indices[word_indices], weights, len(texts))

        seed_hits, second_person = (
            index.find(normalized.hashes)[0]
            for index in (self._seeds, self._second_person)
        )
        evidence, stem_evidence = self._weigh(normalized)
        evidence[seed_hits] = EVIDENCE_TIERS[-1]
        hits = np.flatnonzero(evidence)
        distinct_hits = hits[
            _find_first_occurrences(normalized.hashes[hits], text_indices[hits])
        ]
        distances = _compute_target_distances(hits, second_person, text_indices)
        return np.column_stack(
            [
                *(
                    sum_by_text(distinct_hits, evidence[distinct_hits] >= tier)
                    for tier in EVIDENCE_TIERS
                ),
                *(
                    sum_by_text(hits, evidence[hits] >= tier) / n_words
                    for tier in EVIDENCE_TIERS
                ),
                sum_by_text(distinct_hits, evidence[distinct_hits]),
                stem_evidence
                + sum_by_text(np.intersect1d(distinct_hits, seed_hits))
                * EVIDENCE_TIERS[-1],
                sum_by_text(seed_hits) / n_words,
                sum_by_text(second_person) / n_words,
                sum_by_text(hits, distances <= PROXIMITY_WORDS),
                sum_by_text(hits, 1 / (1 + distances))
                / np.maximum(sum_by_text(hits), 1),
                words.per_text(normalized.obfuscated) / n_words,
                sum_by_text(hits, normalized.obfuscated[hits]),
                *_compute_character_rates(texts),
                np.log1p(words.counts),
            ]
        )

    def _weigh(self, normalized: NormalizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum term evidence per word and maximum recurring-stem evidence per text.

        A recurring stem contributes its evidence once per distinct word form after the first.
        """
        text_indices = normalized.words.owners
        word_evidence = np.zeros(len(text_indices))
        stem_evidence = np.zeros(len(normalized.words.counts))
        for terms in normalized.terms():
            hits, term_indices = self._terms.find(terms)
            word_evidence[hits] = np.maximum(
                word_evidence[hits], self._evidence[term_indices]
            )
            form_indices = _find_first_occurrences(
                normalized.hashes[hits], text_indices[hits]
            )
            pair_keys = (
                term_indices[form_indices] * len(stem_evidence)
                + text_indices[hits[form_indices]]
            )
            pair_keys, n_forms = np.unique(pair_keys, return_counts=True)
            pair_terms, pair_texts = np.divmod(pair_keys, len(stem_evidence))
            np.maximum.at(
                stem_evidence, pair_texts, (n_forms - 1) * self._evidence[pair_terms]
            )
        return word_evidence, stem_evidence


def _find_first_occurrences(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct word in each text."""
    return np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]


def _compute_target_distances(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in its text (inf if none)."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    adjacent = targets[
        (targets.searchsorted(positions) + [[-1], [0]]).clip(0, len(targets) - 1)
    ]
    return np.where(
        text_indices[adjacent] == text_indices[positions],
        abs(adjacent - positions),
        np.inf,
    ).min(axis=0)


def _compute_character_rates(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's per-byte rates of uppercase letters, ``!`` or ``?``, and punctuation."""
    data, offsets = flatten_bytes(texts)
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    masks = (in_range(data, "A", "Z"), is_one_of(data, b"!?"), is_punctuation)
    return [
        segment_sums(mask, offsets) / np.maximum(np.diff(offsets), 1) for mask in masks
    ]
