"""SentencePiece vocabulary parsing and Viterbi segmentation of words into pieces."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from struct import unpack

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX, _DUMMY_PREFIX = 3, 24, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_MAX_CACHED_PAIRS = 500_000

# Best path for a prefix: (score, last piece, last piece's id, token ids emitted for that piece in reverse order).
_State = tuple[float, str, int, tuple[int, ...]]
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A unigram or BPE vocabulary. Pieces are stored with the word boundary marker replaced by a space."""

    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    is_bpe: bool
    adds_leading_mark: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "Vocabulary":
        """Parse a serialized model, raising ``ValueError`` if it cannot encode each word independently."""
        fields = list(_iter_protobuf_fields(model_proto))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        ids = {}
        scores = []
        surfaces = []
        byte_ids = {}
        unknown_id = 0
        for piece_id, entry in enumerate(
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ):
            piece, piece_type = entry[_PIECE_TEXT].decode().replace(
                WORD_BOUNDARY_MARKER, " "
            ), entry.get(_PIECE_TYPE, _NORMAL)
            if piece_type == _NORMAL:
                ids[piece], surface = piece_id, piece.encode()
            elif piece_type == _BYTE:
                surface = bytes.fromhex(piece[3:5])
                byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                unknown_id = piece_id
                surface = _UNKNOWN_SURFACE.encode()
            elif piece_type == _CONTROL:
                surface = b""
            else:
                raise ValueError(
                    f"user-defined and unused pieces, such as {piece!r}, are not supported"
                )
            scores.append(unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0])
            surfaces.append(surface)

        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        spans_words = trainer.get(_MARK_AS_SUFFIX) or any(
            " " in piece.lstrip(" ") for piece in ids
        )
        if model_type not in (_UNIGRAM, _BPE) or spans_words:
            raise ValueError(
                "only unigram and BPE models whose pieces stay within a word are supported"
            )
        adds_leading_mark = bool(normalizer.get(_DUMMY_PREFIX, True))
        return cls(
            ids,
            scores,
            surfaces,
            byte_ids,
            unknown_id,
            model_type == _BPE,
            adds_leading_mark,
        )


class Lattice:
    """Finds each word's best segmentation, reusing the forward pass across words with a common prefix.

    For a unigram model, the best path maximizes the sum of scores. BPE scores are merge ranks and cannot be
    meaningfully summed, so a transition is valid only if applying the merges to the characters of two adjacent
    pieces reproduces those pieces. Exactly one path is valid, and it is the BPE encoding
    (Berglund and van der Merwe, 2023).
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # Index every suffix of every piece so the backward search from a position can stop early.
        self._endings = {
            piece[start:]: _NO_PIECE
            for piece in vocabulary.ids
            for start in range(1, len(piece))
        }
        self._endings.update(vocabulary.ids)
        self._unknown_score = (
            min((vocabulary.scores[i] for i in vocabulary.ids.values()), default=0)
            - _UNKNOWN_PENALTY
        )
        self._allowed: dict[int, bool] = {}

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Yield each word with its token ids. Sorting gives a depth-first trie traversal, with ``states`` as the stack."""
        extend = (
            self._extend_by_merges
            if self._vocabulary.is_bpe
            else self._extend_by_scores
        )
        states: list[_State] = [(0.0, "", _NO_PIECE, ())]
        previous_word = ""
        for word in sorted(words):
            prefix_length = min(len(previous_word), len(word))
            if not word.startswith(previous_word):
                prefix_length = 0
                while word[prefix_length] == previous_word[prefix_length]:
                    prefix_length += 1
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(extend(word, end, states))
            yield word, self._trace(states)
            previous_word = word

    def _extend_by_scores(self, word: str, end: int, states: list[_State]) -> _State:
        character = word[end - 1]
        best = (
            None
            if character in self._vocabulary.ids
            else self._unknown(character, states[-1])
        )
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            piece_id = self._endings.get(piece)
            if piece_id is None:
                break
            if piece_id != _NO_PIECE:
                score = states[start][0] + self._vocabulary.scores[piece_id]
                if best is None or score >= best[0]:
                    best = (score, piece, piece_id, (piece_id,))
        return best

    def _extend_by_merges(self, word: str, end: int, states: list[_State]) -> _State:
        suffixes = self._endings
        pair_cache = self._allowed
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            piece_id = suffixes.get(piece)
            if piece_id is None:
                break
            if piece_id != _NO_PIECE:
                _, previous_piece, previous_id, _ = states[start]
                pair_key = previous_id << 32 | piece_id
                is_allowed = pair_cache.get(pair_key)
                if is_allowed is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_allowed = pair_cache[pair_key] = self._stay_apart(
                        previous_piece if previous_id != _NO_PIECE else "", piece
                    )
                if is_allowed:
                    return 0.0, piece, piece_id, (piece_id,)
        return self._unknown(word[end - 1], states[-1])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-merging ``left + right`` by rank, leftmost first, yields exactly these pieces."""
        ids = self._vocabulary.ids
        scores = self._vocabulary.scores
        parts = list(left + right)
        while True:
            best_index, best_score = 0, float("-inf")
            for index in range(1, len(parts)):
                merged_id = ids.get(parts[index - 1] + parts[index])
                if merged_id is not None and scores[merged_id] > best_score:
                    best_index, best_score = index, scores[merged_id]
            if not best_index:
                return parts == ([left, right] if left else [right])
            parts[best_index - 1] += parts.pop(best_index)

    def _unknown(self, character: str, previous_state: _State) -> _State:
        byte_ids = self._vocabulary.byte_ids
        if byte_ids:
            ids = tuple(byte_ids[byte] for byte in reversed(character.encode()))
        else:
            follows_unknown = previous_state[1] and previous_state[2] == _NO_PIECE
            ids = () if follows_unknown else (self._vocabulary.unknown_id,)
        return previous_state[0] + self._unknown_score, character, _NO_PIECE, ids

    @staticmethod
    def _trace(states: list[_State]) -> tuple[int, ...]:
        reversed_ids, end = [], len(states) - 1
        while end:
            _, piece, _, ids = states[end]
            reversed_ids += ids
            end -= len(piece)
        return tuple(reversed_ids[::-1])


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            position += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
