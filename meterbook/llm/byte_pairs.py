"""Count tokens for every prefix of a text under byte-level byte-pair encoding (BPE), using dynamic programming.

A token sequence is the encoding of its text if and only if no merge crosses the boundary of any adjacent pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization"). So among the tokens that end at a position,
exactly one can follow the last token of the preceding prefix, and the count there is that prefix's count plus one.
"""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from meterbook.llm.batches import CodePointTable, to_code_points

# Long texts are processed in chunks of about this size, split at guaranteed piece (pre-token) boundaries.
_CHARACTERS_AT_ONCE = 2**21
_WORD_END_PATTERN = re.compile(r"\S(?=[ \n])")

_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 32
_MAX_CHAR_BYTES = 4

_LETTER, _DIGIT, _BLANK, _OTHER = range(4)

# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def find_unsupported_features(tokenizer_json: str) -> list[str]:
    """Return the sections of a ``tokenizer.json`` that would make :class:`PrefixCounter` inexact."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    merged_tokens = ["".join(pair) for pair in _parse_merges(model)]
    checks = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "merges": len(set(merged_tokens)) < len(merged_tokens),
        "normalizer": spec["normalizer"] is not None,
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        "added_tokens": any(
            token[option] for token in spec["added_tokens"] for option in token_options
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]


def _parse_merges(model: dict) -> list[list[str]]:
    """Return the merge pairs in rank order, with each byte represented as a Latin-1 character."""
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, start=256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", [])
    )
    return [[token.translate(byte_decoder) for token in pair] for pair in pairs]


def _classify_character(character: str) -> int:
    """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "0", _BLANK: "\t"}
    return next(
        (
            kind
            for kind, sample in samples.items()
            if len(pre_tokenize(sample + character)) == 1
        ),
        _OTHER,
    )


def _common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each segment's common prefix length with the previous segment, in bytes. Segments must be non-empty."""
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    positions = np.arange(len(data))
    prev_sizes = np.append(0, sizes[:-1])
    is_mismatch = data != data[positions - np.repeat(prev_sizes, sizes)]
    first_mismatches = np.minimum.reduceat(
        np.where(is_mismatch, positions, len(data)), starts
    )
    return np.minimum(first_mismatches - starts, np.minimum(sizes, prev_sizes))


class _PieceSolver:
    """Dynamic programming (DP) solver for pieces. Token ids follow merge rank: 256 bytes, then one per merge."""

    def __init__(self, model: dict) -> None:
        token_ids = {chr(byte): byte for byte in range(256)}
        self._halves: list[tuple[int, int] | None] = [None] * 256
        for left, right in _parse_merges(model):
            token_ids[left + right] = len(self._halves)
            self._halves.append((token_ids[left], token_ids[right]))
        self._products = {pair: token_id for token_id, pair in enumerate(self._halves)}

        # Each token caches which tokens it can follow. None marks the start of a piece, where any token is valid.
        self._matcher = ahocorasick.Automaton()
        for token, token_id in token_ids.items():
            self._matcher.add_word(token, (token_id, -len(token), {None: True}))
        self._matcher.make_automaton()
        self._known: dict[bytes, bytes] = {}

    def steps(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the per-character token count deltas of distinct UTF-32 pieces, packed as 32-bit integers."""
        if len(self._known) > _MAX_CACHED_PIECES:
            self._forget()
        results = list(map(self._known.get, pieces))
        miss_indices = sorted(
            (index for index, deltas in enumerate(results) if deltas is None),
            key=pieces.__getitem__,
        )
        uncached = [pieces[index] for index in miss_indices]
        for index, piece, deltas in zip(
            miss_indices, uncached, self._solve(uncached) if uncached else ()
        ):
            results[index] = deltas
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH * _MAX_CHAR_BYTES:
                self._known[piece] = deltas
        return results

    def _solve(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Compute :meth:`steps` for sorted pieces, reusing DP entries for the prefix shared with the previous piece."""
        encoded = b"".join(pieces).decode("utf-32-le").encode()
        data = np.frombuffer(encoded, np.uint8)
        latin1_text = encoded.decode("latin-1")
        char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        piece_char_offsets = np.cumsum([0, *map(len, pieces)]) // _MAX_CHAR_BYTES
        offsets = char_byte_offsets[piece_char_offsets]

        last_tokens, counts, all_counts = [None], [0], []
        for (start, end), lcp in zip(
            pairwise(offsets.tolist()), _common_prefix_lengths(data, offsets).tolist()
        ):
            del last_tokens[lcp + 1 :], counts[lcp + 1 :]
            self._extend(latin1_text[start:end], last_tokens, counts)
            all_counts += counts[1:]

        char_counts = np.array(all_counts, np.int32)[char_byte_offsets[1:] - 1]
        prev_counts = np.roll(char_counts, 1)
        prev_counts[piece_char_offsets[:-1]] = 0
        deltas = (char_counts - prev_counts).tobytes()
        return [
            deltas[start:end]
            for start, end in pairwise(
                (piece_char_offsets * char_counts.itemsize).tolist()
            )
        ]

    def _forget(self) -> None:
        self._known.clear()
        for _, _, can_follow in self._matcher.values():
            can_follow.clear()
            can_follow[None] = True

    def _extend(
        self, piece: str, last_tokens: list[int | None], counts: list[int]
    ) -> None:
        """Append the last token and token count of each prefix that is not yet in the DP tables."""
        num_solved = len(counts) - 1
        for position, candidate in self._matcher.iter(piece):
            if position == num_solved:
                token, prev_index, can_follow = candidate
                is_valid = can_follow.get(last_tokens[prev_index])
                if is_valid is None:
                    is_valid = can_follow[last_tokens[prev_index]] = self._stay_apart(
                        last_tokens[prev_index], token
                    )
                if is_valid:
                    counts.append(counts[prev_index] + 1)
                    last_tokens.append(token)
                    num_solved += 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary of two tokens, by undoing their merges in reverse rank order."""
        rank_limit = len(self._halves)
        while self._products.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so one across the boundary would take precedence.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixCounter:
    """Per-task prefix token counter with a bounded cache of previously seen pieces."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._kinds = CodePointTable(_classify_character)
        self._solver = _PieceSolver(spec["model"])

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 1, 2, ... characters, each encoded independently.

        A special token counts as one token once complete, and as ordinary text until then.
        """
        segments = [
            (text_idx, *segment)
            for text_idx, text in enumerate(texts)
            for segment in self._stretches(text)
        ]
        end_offsets = accumulate(len(span) + 1 for _, span, _ in segments)
        parts = [[] for _ in texts]
        totals = [0] * len(texts)
        for _, group in groupby(
            zip(end_offsets, segments),
            key=lambda entry: entry[0] // _CHARACTERS_AT_ONCE,
        ):
            chunk = [segment for _, segment in group]
            chunk_counts = self._ordinary_counts(
                [span + special_token[:-1] for _, span, special_token in chunk]
            )
            for (text_idx, span, special_token), counts in zip(chunk, chunk_counts):
                parts[text_idx].append(counts + totals[text_idx])
                totals[text_idx] += (int(counts[len(span) - 1]) if span else 0) + bool(
                    special_token
                )
                if special_token:
                    parts[text_idx].append(np.array([totals[text_idx]], np.int32))
        return list(map(np.concatenate, parts))

    def _stretches(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield spans of ordinary text split at token boundaries, each with its trailing special token, if any."""
        parts = [*self._specials.split(text), ""]
        for span, special_token in zip(parts[::2], parts[1::2]):
            start = 0
            while word_end := _WORD_END_PATTERN.search(
                span, start + _CHARACTERS_AT_ONCE
            ):
                yield span[start : word_end.end()], ""
                start = word_end.end()
            yield span[start:], special_token

    def _ordinary_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Compute prefix counts by pre-tokenizing the texts into pieces and solving each distinct piece once."""
        code_points = to_code_points("".join(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts, split_whitespace, contractions = self._piece_starts(
            code_points, text_offsets
        )
        buffers = [
            None,
            pa.py_buffer(starts * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        deltas = pa.array(self._solver.steps(distinct_pieces), pa.large_binary()).take(
            pieces.indices
        )
        flat_deltas = np.frombuffer(deltas.buffers()[2], np.int32, len(code_points))
        totals = np.cumulative_sum(flat_deltas, dtype=np.int32, include_initial=True)

        # Truncation can change the last piece: a whitespace run is not split, and 'r (unlike 're) is not a contraction.
        counts = totals[1:].copy()
        run_starts = starts[np.searchsorted(starts, split_whitespace) - 1]
        for start, last in zip(run_starts.tolist(), split_whitespace.tolist()):
            (run_deltas,) = self._solver.steps(
                [code_points[start : last + 1].tobytes()]
            )
            counts[last] = totals[start] + sum(array("i", run_deltas))
        counts[contractions + 1] = totals[contractions] + 2
        return [
            counts[start:end] - totals[start]
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _piece_starts(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return piece start offsets. A piece is a contraction, or a run of one character class with its leading space.

        Also returns the offsets of final whitespace characters split off longer runs, and of 3-character contractions.
        """
        char_classes = self._kinds[code_points]
        size = len(code_points)
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[offsets] = True
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:size]
        )
        is_start = is_boundary.copy()
        is_start[1:size] |= char_classes[1:] != char_classes[:-1]
        split_whitespace = last_whitespace[~is_start[last_whitespace]]
        is_start[split_whitespace] = True
        is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:size])
        long_contractions = []
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < size]
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + distance] == ord(letter))
                    & ~is_boundary[matches + distance]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
            if len(suffix) > 1:
                long_contractions.append(matches)
        return (
            np.flatnonzero(is_start),
            split_whitespace,
            np.concatenate(long_contractions),
        )
