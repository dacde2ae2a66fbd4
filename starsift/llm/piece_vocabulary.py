"""A SentencePiece model file as arrays that tasks can search."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starsift.llm.texts import (
    ODD_MULTIPLIER,
    SortedKeyIndex,
    mix64,
    lengths_to_offsets,
    segment_positions,
)

SPACE = "▁"

# Field numbers and model types of the model file's protocol buffer.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Merges:
    """How a BPE model makes each piece: from which two, at what rank, and when at the earliest.

    A piece is made at the latest rank among its own and its parts'. Characters have time 0.
    """

    left: np.ndarray
    right: np.ndarray
    ranks: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class PieceVocabulary:
    """The pieces' sorted hashes (``keys``) with their ids, and what is known of each id."""

    model_file: bytes
    keys: SortedKeyIndex
    key_ids: np.ndarray
    inner_pairs: SortedKeyIndex
    hashes: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    merges: Merges | None
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array
    opens_with_added_space: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> PieceVocabulary:
        """Read a unigram or BPE model without user-defined symbols or pieces that span words."""
        model_file = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_file)
        model_type = _read_protobuf_field(
            _read_protobuf_field(model_file, _TRAINER_SPEC, b""), _MODEL_TYPE, _UNIGRAM
        )
        everything = list(range(len(model)))
        names = model.id_to_piece(everything)
        scores = np.float32(model.get_score(everything))
        is_byte = np.array(model.is_byte(everything))
        special = [
            is_kind(everything) for is_kind in (model.is_control, model.is_unknown)
        ]
        is_text = ~(is_byte | np.any(special, axis=0) | model.is_unused(everything))
        pieces = {names[id_]: id_ for id_ in np.flatnonzero(is_text).tolist()}
        if model_type not in (_UNIGRAM, _BPE) or any(
            SPACE in p.lstrip(SPACE) for p in pieces
        ):
            raise ValueError(f"{path} is not a unigram or BPE model of single words")

        hashes = _hash_strings(names)
        lengths = np.where(is_text, list(map(len, names)), 1)
        merges = None
        if model_type == _BPE:
            merges, pieces = _derive_merges(pieces, scores)
        key_ids = np.array(sorted(pieces.values(), key=hashes.item))
        inner_pairs = {a + b for piece in pieces for a, b in pairwise(piece)}
        scores[model.unk_id()] = scores[is_text].min() - 10

        surfaces = [name.replace(SPACE, " ").encode() for name in names]
        for id_ in np.flatnonzero(~is_text):
            surfaces[id_] = b""
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        byte_ids = None
        if is_byte.any():
            byte_ids = np.array(
                model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
            )
            for byte, id_ in enumerate(byte_ids):
                surfaces[id_] = bytes([byte])
        adds_space = model.normalize("a").startswith(SPACE)
        return cls(
            model_file=model_file,
            keys=SortedKeyIndex(hashes[key_ids]),
            key_ids=key_ids,
            inner_pairs=SortedKeyIndex(np.sort(_hash_strings(list(inner_pairs)))),
            hashes=hashes,
            lengths=lengths,
            scores=scores,
            merges=merges,
            unknown_id=model.unk_id(),
            byte_ids=byte_ids,
            surfaces=pa.array(surfaces, pa.binary()),
            opens_with_added_space=np.array(
                [adds_space and n.startswith(SPACE) for n in names]
            ),
        )

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """The piece that has each hash, or -1."""
        ids = np.full(hashes.size, -1)
        found, places = self.keys.find(hashes.ravel())
        ids[found] = self.key_ids[places]
        return ids.reshape(hashes.shape)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_characters(characters: np.ndarray) -> np.ndarray:
    """The coefficients of a string's hash, which is a polynomial in ``ODD_MULTIPLIER``."""
    return mix64(characters.astype(np.uint64) + 1)


def _hash_strings(strings: list[str]) -> np.ndarray:
    lengths = np.array(list(map(len, strings)), np.int64)
    from_the_end = (
        np.repeat(lengths, lengths) - segment_positions(lengths) - 1
    ).astype(np.uint64)
    terms = (
        hash_characters(code_points("".join(strings))) * ODD_MULTIPLIER**from_the_end
    )
    return np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1])


def _derive_merges(
    pieces: dict[str, int], scores: np.ndarray
) -> tuple[Merges, dict[str, int]]:
    """Replay the merges on each piece's own text. Also gives the pieces that this can reach."""
    ranks = np.unique(-scores, return_inverse=True)[1] + 1
    rank_of = {piece: ranks.item(id_) for piece, id_ in pieces.items()}
    left, right, times = np.zeros((3, len(scores)), np.int64)
    reachable = {}
    for piece in sorted(pieces, key=len):
        parts, id_ = list(piece), pieces[piece]
        while len(parts) > 2:
            pairs = enumerate(map("".join, pairwise(parts)))
            _, at = min(
                ((rank_of[p], at) for at, p in pairs if p in rank_of), default=(0, None)
            )
            if at is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2 and all(part in reachable for part in parts):
            left[id_], right[id_] = reachable[parts[0]], reachable[parts[1]]
            times[id_] = max(ranks[id_], times[left[id_]], times[right[id_]])
        if len(parts) == 1 or times[id_]:
            reachable[piece] = id_
    return Merges(left, right, ranks, times), reachable


def _read_protobuf_field(
    message: bytes, number: int, default: int | bytes
) -> int | bytes:
    """One number or nested message of a protocol buffer, which the library does not expose."""
    at = 0

    def varint() -> int:
        nonlocal at
        start = at
        while message[at] & 0x80:
            at += 1
        at += 1
        return sum(
            (byte & 0x7F) << 7 * place for place, byte in enumerate(message[start:at])
        )

    while at < len(message):
        found, wire_type = divmod(varint(), 8)
        if wire_type == 0:
            value = varint()
        else:
            size = varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, at = message[at : at + size], at + size
        if found == number:
            return value
    return default
