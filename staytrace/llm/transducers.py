"""Finite-state transducers for byte-pair encoding (BPE) and for decoding tokens back to text.

Both use transition tables that are populated lazily, the first time the input reaches each transition.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from os.path import commonprefix

MAX_TRANSITIONS = 400_000
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

# A candidate tokenization of the buffered bytes: (complete tokens, prefix of the next token).
Hypothesis = tuple[tuple[bytes, ...], bytes]


class _State(dict):
    """Maps an input symbol to (output, next state), computing and caching each transition on first use."""

    __slots__ = ("machine", "name")

    def __missing__(self, symbol: int) -> tuple:
        self[symbol] = transition = self.machine.build(self.name, symbol)
        return transition


class _LazyTransducer:
    """Lazily built deterministic transducer, defined by ``step(state name, symbol) -> (output, next name)``.

    The cache is cleared when it reaches ``max_transitions``. States then rebuild their transitions from their names.
    """

    def __init__(
        self, step: Callable[[Hashable, int], tuple], max_transitions: int
    ) -> None:
        self._step, self._limit = step, max_transitions
        self._states: dict[Hashable, _State] = {}
        self.transitions = 0

    def state(self, name: Hashable) -> _State:
        state = self._states.get(name)
        if state is None:
            state = self._states[name] = _State()
            state.machine, state.name = self, name
        return state

    def build(self, name: Hashable, symbol: int) -> tuple:
        if self.transitions >= self._limit:
            for state in self._states.values():
                state.clear()
            self._states, self.transitions = {}, 0
        self.transitions += 1
        output, next_name = self._step(name, symbol)
        return output, self.state(next_name)


class BpeTransducer:
    """Single-pass, left-to-right byte-pair encoder that does one table lookup per byte.

    A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
    the same two tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The
    merges therefore define a nondeterministic transducer that guesses token boundaries and validates each pair. A
    deterministic state is the set of active hypotheses. Tokens are emitted once all hypotheses agree on them,
    so the required lookahead depends on the vocabulary rather than the text.
    """

    _START: tuple[Hypothesis, ...] = (((), b""),)
    _END = 256

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._beginnings = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._machine = _LazyTransducer(self._step, max_transitions)
        self._stable: dict[tuple[bytes, ...], bool] = {}
        self._max_pairs = max_transitions

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece of text as little-endian 32-bit token ids. A piece found in the vocabulary is not split."""
        if piece in self._ranks:
            return self._packed([piece])
        return b"".join(self.stream(piece))

    def stream(self, data: Iterable[int]) -> Iterator[bytes]:
        """Yield the packed token ids finalized by each byte, then flush the remaining ids at end of input."""
        state = self._machine.state(self._START)
        for byte in data:
            packed_ids, state = state[byte]
            yield packed_ids
        yield state[self._END][0]

    def _step(
        self, hypotheses: tuple[Hypothesis, ...], symbol: int
    ) -> tuple[bytes, tuple[Hypothesis, ...]]:
        # The last hypothesis is always the one that ends on a token boundary.
        if symbol == self._END:
            return self._packed(hypotheses[-1][0]), self._START
        extended = [(tokens, prefix + bytes([symbol])) for tokens, prefix in hypotheses]
        completed = next(
            (*tokens, last)
            for tokens, last in extended
            if last in self._ranks and self._is_stable((*tokens[-1:], last))
        )
        active = [
            *(
                hypothesis
                for hypothesis in extended
                if hypothesis[1] in self._beginnings
            ),
            (completed, b""),
        ]
        finalized = commonprefix([tokens for tokens, _ in active])
        return self._packed(finalized), tuple(
            (tokens[len(finalized) :], prefix) for tokens, prefix in active
        )

    def _is_stable(self, tokens: tuple[bytes, ...]) -> bool:
        """Check whether merging the bytes of one or two tokens, lowest rank first, reproduces the same tokens."""
        if tokens not in self._stable:
            if len(self._stable) >= self._max_pairs:
                self._stable.clear()
            parts = [bytes([byte]) for token in tokens for byte in token]
            while merges := [
                (self._ranks[pair], index)
                for index, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
                if pair in self._ranks
            ]:
                index = min(merges)[1]
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._stable[tokens] = tuple(parts) == tokens
        return self._stable[tokens]

    def _packed(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join(struct.pack("<I", self._ranks[token]) for token in tokens)


# UTF-8 lead bytes: (min lead byte, max lead byte, continuation byte count, min second byte, max second byte).
_LEAD_BYTES = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
# Decoder state: (partial code point, remaining byte count, min next byte, max next byte).
UTF8_INITIAL_STATE = (0, 0, 0, 0)


def utf8_step(
    state: tuple[int, int, int, int], byte: int
) -> tuple[str, tuple[int, int, int, int]]:
    """Consume one byte and return (decoded text, next state). Each ill-formed subsequence produces one U+FFFD."""
    code, remaining, min_byte, max_byte = state
    if remaining and min_byte <= byte <= max_byte:
        code = code << 6 | byte & 0x3F
        return (
            (chr(code), UTF8_INITIAL_STATE)
            if remaining == 1
            else ("", (code, remaining - 1, 0x80, 0xBF))
        )
    error_prefix = REPLACEMENT if remaining else ""
    if byte < 0x80:
        return error_prefix + chr(byte), UTF8_INITIAL_STATE
    for min_lead, max_lead, continuation_count, min_byte, max_byte in _LEAD_BYTES:
        if min_lead <= byte <= max_lead:
            return error_prefix, (
                byte & 0x3F >> continuation_count,
                continuation_count,
                min_byte,
                max_byte,
            )
    return error_prefix + REPLACEMENT, UTF8_INITIAL_STATE


class StreamingDecoder:
    """Decodes token ids incrementally. A character split across tokens is buffered until it is complete."""

    _END = -1

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._machine = _LazyTransducer(self._step, max_transitions)

    def stream(self, token_ids: Iterable[int]) -> Iterator[str]:
        """Yield the text completed by each id, then flush. Unknown ids and invalid UTF-8 produce U+FFFD."""
        state = self._machine.state(UTF8_INITIAL_STATE)
        for token_id in token_ids:
            text, state = state[token_id]
            yield text
        yield state[self._END][0]

    def _step(
        self, state: tuple[int, int, int, int], token_id: int
    ) -> tuple[str, tuple[int, int, int, int]]:
        if token_id == self._END:
            return (
                "" if state == UTF8_INITIAL_STATE else REPLACEMENT
            ), UTF8_INITIAL_STATE
        text = ""
        for byte in self._tokens.get(token_id, REPLACEMENT.encode()):
            decoded, state = utf8_step(state, byte)
            text += decoded
        return text, state
