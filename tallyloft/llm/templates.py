"""Tokenize texts into templates: lowercase tokens with typed slots for numbers, units and names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from tallyloft.llm import arrays, characters

WORD, NUMBER, UNIT, NAME = range(4)

# The token kinds that each window form replaces with placeholders. The form that leaves names
# unmasked matches copies whose capitalization has changed.
FORMS = ((), (NUMBER, UNIT), (NUMBER, UNIT, NAME))

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, speed, currency and proportion. Only matched after a number.
UNIT_WORDS = """
    mm cm m km ft yd mi meter meters metre metres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles
    mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons quart quarts pint pints cup cups
    ms s sec min h hr hrs second seconds minute minutes hour hours day days week weeks
    month months year years mph kph knots
    cent cents dollar dollars euro euros yen yuan rupee rupees peso pesos usd eur gbp
    percent degree degrees
"""

# Common English sentence and question openers, not treated as names even when capitalized.
OPENING_WORDS = """
    the this that these those an each every all some any both there it he she they we you
    his her their its our your my if when while after before since because although then now
    and but or so in on at by for from to with of as during
    how what which who whom whose where why is are was were do does did can could will would
    find calculate compute solve determine evaluate simplify suppose assume let given
"""


@dataclass(frozen=True)
class Tokens:
    """Word and number tokens for a batch of texts, delimited by punctuation and whitespace.

    For each token, ``values`` holds its lowercase hash, ``kinds`` one of the four token kinds, and
    ``starts`` and ``ends`` its code point offsets within its text. The tokens of text ``t`` start
    at ``bounds[t]``.

    In ``unspaced`` scripts a run of letters is a whole clause, so each letter and its combining
    marks form a separate token.
    """

    values: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    unspaced: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Tokens:
        """Tokenize ``texts`` and classify each token.

        A name starts with an uppercase letter followed by a lowercase one, anywhere in a sentence.
        """
        tokens = cls._by_shape(texts)
        lexicon_hashes, lexicon_kinds = _build_lexicon()
        lexicon_indices = np.minimum(
            np.searchsorted(lexicon_hashes, tokens.values), len(lexicon_hashes) - 1
        )
        matched = np.flatnonzero(lexicon_hashes[lexicon_indices] == tokens.values)
        matched_kinds = lexicon_kinds[lexicon_indices[matched]]
        tokens.kinds[matched[matched_kinds != UNIT]] = matched_kinds[
            matched_kinds != UNIT
        ]
        unit_candidates = np.setdiff1d(matched[matched_kinds == UNIT], tokens.bounds)
        tokens.kinds[unit_candidates[tokens.kinds[unit_candidates - 1] == NUMBER]] = (
            UNIT
        )
        return tokens

    @classmethod
    def _by_shape(cls, texts: list[str]) -> Tokens:
        code_points = characters.code_points(" ".join([*texts, ""]))
        char_classes = characters.classes().take(code_points)
        is_digit = char_classes == characters.DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        is_digit[
            between_digits[np.isin(code_points[between_digits], list(b".,:/"))]
        ] = True
        run_types = (char_classes >= characters.MARK).view(np.int8) - is_digit.view(
            np.int8
        )
        unspaced = characters.unspaced().take(code_points)
        is_boundary = np.diff(run_types, prepend=np.int8(0)) != 0
        is_boundary[1:] |= (unspaced[1:] | unspaced[:-1]) & (
            char_classes[1:] >= characters.LETTER
        )
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(run_types[boundaries])
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]

        lowercased = characters.lower_case().take(code_points).astype(np.uint16)
        hashes = arrays.span_hashes(lowercased.view(np.uint8), 2 * starts, 2 * ends)
        is_name = (char_classes[starts] == characters.CAPITAL) & (
            char_classes[starts + 1] == characters.LETTER
        )
        kinds = is_name * np.int8(NAME) + is_digit[starts] * np.int8(NUMBER)
        text_starts = arrays.counts_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)
        offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            hashes, kinds, starts - offsets, ends - offsets, bounds, unspaced[starts]
        )

    def text_lengths(self) -> np.ndarray:
        """Count the token characters in each text. Letters in unspaced scripts count as two."""
        return np.diff(
            arrays.counts_to_offsets(self.ends - self.starts + self.unspaced)[
                self.bounds
            ]
        )

    def slots(self, form: tuple[int, ...]) -> np.ndarray:
        """Return a mask of the tokens that ``form`` replaces with placeholders."""
        return np.isin(np.arange(NAME + 1), form).take(self.kinds)

    def window_keys(self, form: tuple[int, ...], width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, using placeholders for ``form``'s slots."""
        canonical = np.where(
            self.slots(form), self.kinds.astype(np.uint64), self.values
        )
        # Add the width to avoid a hash collision between "a b c" and "a b b c".
        return arrays.window_hashes(canonical, width) + np.uint64(width)


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens._by_shape([NUMBER_WORDS, UNIT_WORDS, OPENING_WORDS])
    kinds = np.repeat([NUMBER, UNIT, WORD], np.diff(tokens.bounds))
    order = np.argsort(tokens.values)
    return tokens.values[order], kinds[order]
