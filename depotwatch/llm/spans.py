"""Column expressions for spans: arrays of structs with a zero-based ``start`` and an exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotwatch.llm.columns import extract_matches, let, total

_CHUNK_SIZE = 1024


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        sorted_starts = bounds["starts"]
        sorted_ends = bounds["ends"]
        new_starts = F.filter(
            sorted_starts,
            lambda start, i: F.coalesce(start > F.get(sorted_ends, i - 1), F.lit(True)),
        )
        new_ends = F.filter(
            sorted_ends,
            lambda end, i: F.coalesce(F.get(sorted_starts, i + 1) > end, F.lit(True)),
        )
        return F.zip_with(new_starts, new_ends, _span)

    return let(
        F.struct(
            F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
        ),
        merge_sorted,
    )


def gaps_between(merged_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans in a sequence of ``length``. Gaps may be empty."""
    return F.zip_with(
        F.array_prepend(merged_spans["end"], 0),
        F.array_append(merged_spans["start"], length),
        _span,
    )


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of the merged spans."""
    return total(F.transform(merged_spans, lambda span: span["end"] - span["start"]))


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous range of code points covered by ``spans`` with ``placeholder``. Nulls are preserved.

    Spark locates a code point by scanning from the start of the string, so the text is first split into short chunks.
    """

    def redact_chunks(chunks: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            chunk_indices = F.sequence(
                *((gap[bound] / _CHUNK_SIZE).cast("int") for bound in ("start", "end"))
            )
            chunk_text = F.concat_ws(
                "", F.transform(chunk_indices, lambda i: F.get(chunks, i))
            )
            return F.substring(
                chunk_text, gap["start"] % _CHUNK_SIZE + 1, gap["end"] - gap["start"]
            )

        gaps = let(
            merge_spans(spans["start"], spans["end"]),
            lambda merged: gaps_between(merged, F.length(text)),
        )
        return F.array_join(F.transform(gaps, extract_gap_text), placeholder)

    return F.when(
        F.size(spans) > 0,
        let(extract_matches(text, f"(?s).{{1,{_CHUNK_SIZE}}}+"), redact_chunks),
    ).otherwise(text)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
