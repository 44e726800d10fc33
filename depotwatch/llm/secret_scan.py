"""Detect credentials in text using regex patterns and token efficiency.

A BPE tokenizer averages several characters per token on human-written text, but fewer than two on random strings.
This ratio detects keys in formats that no pattern covers.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.batches import map_texts
from depotwatch.llm.columns import unique_column_name
from depotwatch.llm.spans import redact
from depotwatch.llm.vocabularies import load_ranks, vocabulary_path

# Common secret formats: an assignment to a credential keyword, an access key id, and a long hexadecimal string.
_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII,
    ),
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_MIN_VALUE_LENGTH = 6
# Longer strings are tokenized in chunks because BPE merging takes superlinear time.
_CHUNK_CHARS = 1024
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
RANDOM_KIND = "random"
# Longer runs of letters are not automatically treated as words.
_MAX_WORD_LENGTH = 23
# Strings with fewer distinct characters, such as DNA sequences or separator lines, are not treated as keys.
_MIN_DISTINCT_CHARS = 6
# Symbols take one token each in any text, so scale down the characters-per-token threshold for strings containing them.
_SYMBOL_DISCOUNT = 0.75

# Matches a full segment of a path or name, including the surrounding separators.
_SEGMENT = "[/_-]?(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])[/_-]?"
_WORD = re.compile(
    _SEGMENT.format(
        f"[A-Z]?[a-z]{{4,{_MAX_WORD_LENGTH}}}+|[A-Z]{{4,{_MAX_WORD_LENGTH}}}+"
    )
)
# Known false positives that may tokenize poorly: first segments, then whole strings.
_IDENTIFIER = re.compile(
    _SEGMENT.format(r"""
          (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})  # MD5 and SHA
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})  # UUIDs
        | [0-7][0-9A-HJKMNP-TV-Z]{25}                       # ULIDs
        | Qm[1-9A-HJ-NP-Za-km-z]{44}                        # IPFS content ids
        """),
    re.VERBOSE,
)
_ALLOWLIST_PATTERN = re.compile(
    rf"""
      (?:md5|sha1|sha256|sha384|sha512)-.+                  # integrity attributes
    | (?:iVBORw0KGgo|/9j/|R0lGOD|UklGR).*                   # inline PNG, JPEG, GIF and WebP images
    | [0-9TZ+/_-]+                                          # numbers, dates and times
    | (?=.*(?i:abcdefgh)).*                                 # alphabets
    | [a-z]{{3,}}+[0-9]*+(?:(?=.?.?(?i:[aeiou]))[A-Z][a-z]++[0-9]*+)++  # names in camel case
    | (?:(?:[A-Z]?[a-z]{{1,{_MAX_WORD_LENGTH}}}+|[A-Z]{{1,{_MAX_WORD_LENGTH}}}+)?+  # words, and names or paths made of words
         [0-9]*+(?:[+/_=-]++|$))++
    """,
    re.VERBOSE,
)
# Generated passwords have mixed case and a symbol. Percent-encoded URLs are excluded.
_PASSWORD_SYMBOL = "[!@#$%^&*]"
_PASSWORD = re.compile(
    f"(?=.*{_PASSWORD_SYMBOL})(?=.*[a-z])(?=.*[A-Z])(?!(?>.*?%[0-9A-Fa-f]{{2}}){{2}})"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(
    docs: DataFrame,
    ranks_file: str | None = None,
    min_length: int = 16,
    max_chars_per_token: float = 2.0,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: each span's ``kind``, ``start`` and exclusive ``end`` in code points, ordered by start.

    The kinds ``assign`` (name and value), ``access`` and ``hex`` are leftmost regex matches and may overlap each other.
    ``random`` is any other string of at least ``min_length`` Base64 characters with at most ``max_chars_per_token``,
    unless it looks like a digest, an identifier or a word. Ties on start are broken by kind, in that order.
    Digests and identifiers within a path or name are excluded from the check, and keys surrounded by words are still
    detected. A mixed-case password containing any of ``!@#$%^&*`` is also ``random``, at 75% of that ratio or less.

    Each text is scanned in full and independently, without a shuffle, so duplicate rows get identical results and empty
    input yields empty output. Null and empty texts have no secrets. Input columns are preserved, except that an existing
    ``secrets`` column is overwritten. ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    return map_texts(
        docs,
        text,
        _Scanner(ranks_file, min_length, max_chars_per_token),
        "secrets",
        _SPANS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    ranks_file: str | None = None,
    min_length: int = 16,
    max_chars_per_token: float = 2.0,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``placeholder``, preserving all rows, other columns and null texts."""
    spans_col = unique_column_name(docs, "secrets")
    scanned = map_texts(
        docs,
        text,
        _Scanner(ranks_file, min_length, max_chars_per_token),
        spans_col,
        _SPANS_SCHEMA,
    )
    return scanned.withColumn(
        text, redact(F.col(text), F.col(spans_col), placeholder)
    ).drop(spans_col)


class _Scanner:
    def __init__(
        self, ranks_file: str | None, min_length: int, max_chars_per_token: float
    ):
        if min_length < 1:
            raise ValueError("min_length must be at least 1")
        self._ranks_file = ranks_file or vocabulary_path("byte_bpe_50k.tiktoken")
        self._candidate = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self._symbolic_candidate = re.compile(
            f"[A-Za-z0-9!@#$%^&*+_-]{{{min_length},}}"
        )
        self._max_chars_per_token = max_chars_per_token
        self._vocabulary = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._vocabulary = self._vocabulary or load_ranks(self._ranks_file)

        # Prefilter with Arrow's regex engine, which rules out most texts much faster than searching for match offsets.
        def match_mask(pattern: str) -> list[bool]:
            return pc.match_substring_regex(texts, pattern).to_pylist()

        combined_pattern = "|".join(
            regex.pattern for regex in _SECRET_PATTERNS.values()
        )
        masks = (
            match_mask(combined_pattern),
            match_mask(_PASSWORD_SYMBOL),
            match_mask(self._candidate.pattern),
        )
        return pa.array(
            list(map(self._spans, texts.to_pylist(), *masks)), _SPANS_ARROW_TYPE
        )

    def _spans(
        self, text: str, has_pattern: bool, has_symbol: bool, has_candidate: bool
    ) -> list[tuple[str, int, int]]:
        spans = (
            sorted(_find_pattern_spans(text), key=_span_start) if has_pattern else []
        )
        if has_symbol:
            spans = _add_random_spans(spans, self._passwords(text))
        if has_candidate:
            spans = _add_random_spans(
                spans, self._random_parts(text, (_IDENTIFIER, _WORD), judge_whole=False)
            )
        return spans

    def _passwords(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._symbolic_candidate.finditer(text):
            candidate = match[0]
            if (
                _PASSWORD.match(candidate)
                and not _IDENTIFIER.search(candidate)
                and self._is_random(candidate, _SYMBOL_DISCOUNT)
            ):
                yield match.span()

    def _random_parts(
        self, text: str, exclude_patterns: Sequence[re.Pattern], judge_whole: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield spans of random-looking candidates. For the rest, mask matches of ``exclude_patterns[0]`` and recurse."""
        for match in self._candidate.finditer(text):
            if _ALLOWLIST_PATTERN.fullmatch(match[0]):
                continue
            if judge_whole and self._is_random(match[0]):
                yield match.span()
            elif exclude_patterns:
                masked = exclude_patterns[0].sub(
                    lambda excluded: " " * len(excluded[0]), match[0]
                )
                for start, end in self._random_parts(
                    masked, exclude_patterns[1:], judge_whole=True
                ):
                    yield match.start() + start, match.start() + end

    def _is_random(self, candidate: str, discount: float = 1.0) -> bool:
        if len(set(candidate)) < _MIN_DISTINCT_CHARS:
            return False
        chunks = (
            candidate[offset : offset + _CHUNK_CHARS]
            for offset in range(0, len(candidate), _CHUNK_CHARS)
        )
        n_tokens = sum(len(self._vocabulary.encode_ordinary(chunk)) for chunk in chunks)
        return len(candidate) <= discount * self._max_chars_per_token * n_tokens


def _add_random_spans(
    spans: list[tuple[str, int, int]], candidates: Iterable[tuple[int, int]]
) -> list[tuple[str, int, int]]:
    """Merge ``candidates`` into the sorted ``spans``, skipping any that are fully contained in an existing span."""
    max_ends = list(accumulate((end for _, _, end in spans), max, initial=0))
    added = (
        (RANDOM_KIND, start, end)
        for start, end in candidates
        if max_ends[bisect_right(spans, start, key=_span_start)] < end
    )
    return sorted([*spans, *added], key=_span_start)


def _find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= _MIN_VALUE_LENGTH:
                yield kind, *match.span()


def _span_start(span: tuple[str, int, int]) -> int:
    return span[1]
