"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

The measures follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.columns import (
    WORD_PATTERN,
    extract_matches,
    let,
    sanitize_text,
    window_at,
    window_starts,
    expand_struct,
)
from depotwatch.llm.spans import covered_length, merge_spans

# The commonest function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from or an have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par pas au sur avec ou il ne
    de la que el en y a los del se las por un para con no una su al es lo como
    """.split())
_REPEAT_WINDOW = 5
_LOW_32_BITS_MASK = 2**32 - 1

# What a rule can measure: a count of the text, and the count that divides it.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The range, ends included, in which a measure must lie for texts of ``from_words`` words or more."""

    measure: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(f"unknown measure {self.measure}")


THRESHOLDS = (
    Threshold("words", least=10),
    Threshold("word_length", least=2, most=15),
    Threshold("symbols_per_word", most=0.1),
    Threshold("exclamations_per_word", most=0.3),
    Threshold("stop_word_share", least=0.04, from_words=50),
    Threshold("repeated_word_share", most=0.2),
    Threshold("duplicate_line_share", most=0.5),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.5, from_words=50),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add each text's counts, the measures on which it fails (``failed_rules``) and whether it is ``kept``.

    Words lie between ASCII white space, and only lines with a word count. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_exclamations``, ``n_stop_words`` (in lower case or
    capitalised), ``n_repeat_words`` (words in any five-word window that occurs twice), ``n_lines``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Each row is judged whole and on its own, without a shuffle, so repeated rows get the same result and no rows give
    none. A null text is empty: its counts are 0. A ratio without a divisor fails no rule. Input columns pass through,
    except that the added ones replace their namesakes.
    """
    return expand_struct(docs, _evaluate_text(text, thresholds, stop_words))


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with their columns unchanged."""
    return docs.filter(_evaluate_text(text, thresholds, stop_words)["kept"])


def _evaluate_text(
    text: str, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def judged(counts: Column) -> Column:
        failures = [
            F.when(_violates_threshold(threshold, counts), threshold.measure)
            for threshold in thresholds
        ]
        failed = F.array_compact(F.array(*failures).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(
        let(
            let(sanitize_text(text), _split_text),
            lambda parts: _compute_text_counts(parts, stop_words),
        ),
        judged,
    )


def _violates_threshold(threshold: Threshold, counts: Column) -> Column:
    count, divisor = QUALITY_METRICS[threshold.measure]
    value = F.try_divide(counts[count], counts[divisor]) if divisor else counts[count]
    return (counts["n_words"] >= threshold.from_words) & ~value.between(
        threshold.least, threshold.most
    )


def _split_text(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        text.alias("text"),
        extract_matches(text, WORD_PATTERN).alias("words"),
        lines.alias("lines"),
    )


def _compute_text_counts(parts: Column, stop_words: Collection[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_forms))),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•·‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(
                lines,
                lambda line: let(F.rtrim(line, F.lit(" \t\r")), _ends_with_ellipsis),
            )
        ),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _repeated_words(words: Column) -> Column:
    """Sorting hashes of the windows shows which may repeat. Only those are then compared by their words."""

    def tagged(hashes: Column) -> Column:
        """One number per window, with its hash in the upper half and its start in the lower."""

        def tag(start: Column) -> Column:
            return F.shiftleft(
                F.xxhash64(*window_at(hashes, start, _REPEAT_WINDOW)), 32
            ).bitwiseOR(start)

        return F.transform(window_starts(hashes, _REPEAT_WINDOW), tag)

    def spelt_out(tag: Column) -> Column:
        start = tag.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(words, start, _REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count(starts: Column) -> Column:
        return covered_length(
            merge_spans(
                starts, F.transform(starts, lambda start: start + _REPEAT_WINDOW)
            )
        )

    suspects = _find_duplicates(
        let(F.transform(words, lambda word: F.xxhash64(word)), tagged),
        lambda tag: F.shiftright(tag, 32),
    )
    return let(
        _find_duplicates(
            F.transform(suspects, spelt_out), lambda window: window["words"]
        )["start"],
        count,
    )


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their ``key`` with another. Sorting them must bring equal keys together."""

    def next_to_twin(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return (key(value) == key(F.get(ordered, at - 1))) | (
                key(value) == key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), next_to_twin)
