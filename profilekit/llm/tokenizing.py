"""Cutting texts into the pre-tokens that a tokenizer encodes independently of each other.

The ids of a text are those of its pre-tokens, end to end. A corpus has far fewer distinct pre-tokens than
words, so the tokenizer itself, which is slow, need only see each of them once.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from profilekit.llm.tallies import KeyExtractor
from profilekit.llm.text import (
    classify_bytes,
    strings_to_bytes,
    build_list_array,
    is_character_start,
    split_words,
    bytes_to_strings,
)

LETTER, NUMBER, SIGN, BLANK = range(4)
ASCII_WHITESPACE = " \t\n\v\f\r"
# The English contractions that byte-level pre-tokenizers keep whole.
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
ENCODE_BATCH_SIZE = 4096


def load_tokenizer(file: str) -> Tokenizer:
    """The tokenizer in a JSON file, without truncation or padding. A bare name is sought in ``$TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(file) else os.environ.get("TOKENIZER_DIR", "")
    tokenizer = Tokenizer.from_file(os.path.join(folder, file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_each(tokenizer: Tokenizer, strings: pa.Array) -> Iterator[Encoding]:
    """The encoding of every string, without added special tokens, on the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(strings), ENCODE_BATCH_SIZE):
        some = strings[start : start + ENCODE_BATCH_SIZE].to_pylist()
        yield from tokenizer.encode_batch_fast(some, add_special_tokens=False)


def _classify_character(character: str) -> int:
    """Asked of the tokenizer library, whose version of Unicode need not be Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    return next(
        (
            kind
            for kind, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        BLANK,
    )


def _byte_level_boundaries(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin, as a mask over the bytes and their end. ``borders`` are cuts given beforehand."""
    classes = classify_bytes(data, _classify_character)
    cuts = borders.copy()
    cuts[1:-1] |= classes[1:] != classes[:-1]

    # The last blank before a word leaves its run: a space joins the word, and any other stands alone.
    last_blanks = np.flatnonzero((classes[:-1] == BLANK) & cuts[1:-1] & ~borders[1:-1])
    cuts[last_blanks + 1] = data[last_blanks] != ord(" ")
    while len(last_blanks):
        opens = is_character_start(data[last_blanks])
        cuts[last_blanks[opens]] = True
        last_blanks = last_blanks[~opens] - 1

    for start, stop in (
        found.span() for found in CONTRACTION_PATTERN.finditer(data.data)
    ):
        if cuts[start] and not borders[start + 1 : stop].any():
            cuts[start + 1 : stop], cuts[stop] = False, True
    return cuts


def byte_level_pre_tokens(texts: pa.Array, specials: re.Pattern | None) -> pa.Array:
    """Runs of letters, of digits or of signs with the space before them, runs of blanks, and special strings."""
    data, offsets = strings_to_bytes(texts)
    searched = pairwise(offsets.tolist()) if specials else ()
    spans = [
        found.span()
        for start, stop in searched
        for found in specials.finditer(data.data, start, stop)
    ]
    borders = np.zeros(len(data) + 1, bool)
    borders[offsets] = borders[np.array(spans, np.int64)] = True
    cuts = _byte_level_boundaries(data, borders)
    for start, stop in spans:
        cuts[start + 1 : stop] = False
    starts = np.flatnonzero(cuts)
    return build_list_array(
        bytes_to_strings(data, starts), np.diff(np.searchsorted(starts, offsets))
    )


def _as_single_pre_tokens(texts: pa.Array) -> pa.Array:
    return build_list_array(texts.cast(pa.string()), np.ones(len(texts), np.int64))


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    def pieces(text: str) -> list[str]:
        normal = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    return all(
        pieces(f"a{blank * n}b") == pieces("a") + pieces("b")
        for blank in ASCII_WHITESPACE
        for n in (1, 3)
    )


def get_pre_token_splitter(tokenizer: Tokenizer) -> KeyExtractor:
    """The function that lists the pre-tokens of texts for this tokenizer.

    Byte-level tokenizers are cut as they cut themselves, and those that drop white space are cut at ASCII
    blanks. For any other, a whole text is one pre-token, which is slow but right.
    """
    added = list(tokenizer.get_added_tokens_decoder().values())
    stretchy = any(token.lstrip or token.rstrip or token.single_word for token in added)
    if stretchy or tokenizer.pre_tokenizer is None:
        return _as_single_pre_tokens
    first_step = json.loads(tokenizer.pre_tokenizer.__getstate__())
    plain_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if tokenizer.normalizer is None and first_step.items() >= plain_byte_level.items():
        longest_first = sorted(
            (token.content.encode() for token in added), key=len, reverse=True
        )
        specials = (
            re.compile(b"|".join(map(re.escape, longest_first))) if added else None
        )
        return partial(byte_level_pre_tokens, specials=specials)
    spans_words = any(
        blank in token.content for token in added for blank in ASCII_WHITESPACE
    )
    return (
        split_words
        if _drops_whitespace(tokenizer) and not spans_words
        else _as_single_pre_tokens
    )
