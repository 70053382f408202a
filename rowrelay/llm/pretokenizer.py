r"""Vectorized pre-tokenizer that splits texts into the pieces byte-level BPE encodes separately.

The pieces are the matches of the GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regex is run on the text. Each code point is assigned a character class that encodes the
required lookahead, and each class is a transition function of a small finite automaton. Function
composition is associative, so a parallel prefix scan computes the state at every position at once.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow.compute as pc

from rowrelay.llm.arrays import code_points, for_each_code_point

# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


class _CharClass(IntEnum):
    LETTER, NUMBER, OTHER, WHITE = range(4)
    # Whitespace directly before non-whitespace: a space starts the next piece, while any other
    # whitespace character forms its own piece.
    LEADING_SPACE, LONE_WHITE = 4, 5
    # An apostrophe followed by a one-letter or two-letter contraction suffix.
    APOSTROPHE_1, APOSTROPHE_2 = 6, 7


class _State(IntEnum):
    IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE = range(4)
    AFTER_SPACE, BETWEEN, OWES_1, OWES_2 = range(4, 8)


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (_State.OWES_1, _State.OWES_2):
        return _State.BETWEEN if state == _State.OWES_1 else _State.OWES_1, False
    # A new piece enters the state with the same enum value as its first character's class. Inside
    # a piece, an apostrophe is treated as ordinary punctuation.
    base_class = (
        _CharClass.OTHER
        if char_class in (_CharClass.APOSTROPHE_1, _CharClass.APOSTROPHE_2)
        else char_class
    )
    if base_class <= _CharClass.WHITE and state in (
        _State(base_class),
        _State.AFTER_SPACE,
    ):
        return _State(base_class), False
    return _State(char_class), True


class _Automaton:
    """Lookup tables for the transition functions, where a symbol is also its function's index.

    A symbol is a character class, offset by the number of classes at the start of a text.
    """

    def __init__(self):
        transitions = [
            [_transition(state, char_class) for state in _State]
            for char_class in _CharClass
        ]
        transitions += [
            [_transition(_State.BETWEEN, char_class)] * len(_State)
            for char_class in _CharClass
        ]
        self.starts_piece = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )

        functions = [tuple(state for state, _ in row) for row in transitions]
        for first in functions:
            composed = (
                tuple(step[state] for state in first)
                for step in functions[: len(transitions)]
            )
            functions.extend(f for f in dict.fromkeys(composed) if f not in functions)
        function_ids = {function: n for n, function in enumerate(functions)}
        composition_table = [
            [function_ids[tuple(g[state] for state in f)] for g in functions]
            for f in functions
        ]
        self.then = np.array(composition_table, np.int16)
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.result = np.array([function[0] for function in functions], np.int16)

        is_letter, is_number = map(
            for_each_code_point, (pc.utf8_is_alpha, pc.utf8_is_numeric)
        )
        classes = np.select(
            [is_letter, is_number],
            [_CharClass.LETTER, _CharClass.NUMBER],
            _CharClass.OTHER,
        )
        self.class_of = classes.astype(np.int16)
        self.class_of[WHITE_SPACE] = _CharClass.WHITE

    def states_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        Transitions are composed over doubling spans until none depends on its input state.
        """
        functions, stride = symbols.copy(), 1
        while not self.is_constant.take(functions).all():
            pair_indices = functions[:-stride] * len(self.then) + functions[stride:]
            functions[stride:] = self.then.take(pair_indices)
            stride *= 2
        return self.result.take(functions)


_get_automaton = cache(_Automaton)


def piece_offsets(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pieces in the valid UTF-8 texts delimited by `offsets`."""
    automaton = _get_automaton()
    chars = code_points(str(data.data, "utf-8"))
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_text_start = np.zeros(len(chars) + 2, bool)
    is_text_start[byte_offsets.searchsorted(offsets)] = True

    classes = automaton.class_of.take(chars)
    is_whitespace = classes == _CharClass.WHITE
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
    )
    is_space = chars[whitespace_ends] == ord(" ")
    classes[whitespace_ends] = np.where(
        is_space, _CharClass.LEADING_SPACE, _CharClass.LONE_WHITE
    )
    apostrophes = np.flatnonzero(chars == ord("'"))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[chars[matches + distance] == ord(letter)]
        classes[matches] = (
            _CharClass.APOSTROPHE_1
            if len(contraction) == 1
            else _CharClass.APOSTROPHE_2
        )

    classes[is_text_start[:-2]] += len(_CharClass)
    previous_states = np.roll(automaton.states_after(classes), 1)
    is_piece_start = automaton.starts_piece.take(
        classes * len(_State) + previous_states
    )
    return np.append(byte_offsets[is_piece_start], len(data))
