"""Detect PII with weak supervision, using only built-in Spark functions.

Regexes generate candidate spans. Labeling functions vote on each span based on its format, gazetteers and context.
Their reliabilities are learned from the votes on the corpus itself, along with a classifier for the final prediction.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.llm import gazetteers
from depotwatch.llm.columns import (
    extract_matches,
    let,
    sanitize_text,
    total,
    unique_column_name,
)
from depotwatch.llm.label_model import LabelModel, fit_label_model
from depotwatch.llm.spans import redact

_CONTEXT_CHARS = 32
_SHAPE_BUCKETS = 16
_WORD_BUCKETS = 16


@dataclass(frozen=True)
class _EntityType:
    """Detection rules for one PII entity type.

    Attributes:
        pattern: Regex that generates candidate spans. It must run in linear time and without recursion on any text.
        cues: Context keywords that typically precede the entity.
        is_valid: Optional format validator.
        is_listed: Optional gazetteer lookup.
        needs: Prefilter regex used to skip most texts cheaply. It must match every text that contains the entity.
        certain: Whether format validation alone determines the result.
    """

    name: str
    pattern: str
    cues: Sequence[str]
    is_valid: Callable[[Column], Column] | None = None
    is_listed: Callable[[Column], Column] | None = None
    needs: str = "[0-9]"
    certain: bool = False


def _keyword_pattern(words: Sequence[str]) -> str:
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = total(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1


def _is_known_name(value: Column) -> Column:
    words = F.split(F.lower(value), "[ -]")
    return words[0].isin(gazetteers.GIVEN_NAMES) & F.element_at(words, -1).isin(
        gazetteers.FAMILY_NAMES
    )


_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NAME_WORD = rf"(?:\p{{Lu}}['’]|Ma?c)?{_CAPITALISED}(?:-{_CAPITALISED})?+"
_NEXT_NAME_WORD = (
    rf"(?: \p{{Lu}}\.){{0,2}} (?!{_keyword_pattern(gazetteers.HONORIFICS)}){_NAME_WORD}"
)
_GIVEN_NAME = _keyword_pattern(gazetteers.GIVEN_NAMES)
_AFTER_HONORIFIC = (
    rf"(?<=(?<!\p{{L}})(?:{'|'.join(map(str.capitalize, gazetteers.HONORIFICS))})\.? )"
)
_STREET = _keyword_pattern(gazetteers.STREET_WORDS)
_STREET_OPENING = _keyword_pattern(gazetteers.STREET_PREFIXES)
_STREET_ENDING = rf"(?iu:{'|'.join(gazetteers.STREET_SUFFIXES)})\.?(?= [0-9])"
_DAY = r"[0-9]{1,2}(?:\.|st|nd|rd|th|er)?"
_MONTH = _keyword_pattern(gazetteers.MONTHS)
_YEAR = "(?:19|20)[0-9]{2}(?![0-9])"
_ENTITY_TYPES = (
    _EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gazetteers.MAIL_CUES,
        is_valid=lambda value: F.lit(True),
        is_listed=lambda value: value.rlike(
            "@" + _keyword_pattern(gazetteers.MAIL_PROVIDERS)
        ),
        needs="@",
        certain=True,
    ),
    _EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        gazetteers.HOST_CUES,
        _is_ip_address,
        certain=True,
    ),
    _EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        gazetteers.CARD_CUES,
        _is_card_number,
        certain=True,
    ),
    _EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        gazetteers.PHONE_CUES,
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        certain=True,
    ),
    _EntityType(
        "telephone",
        # National formats for North America, France, and Germany or the UK.
        r"(?=[0-9(])(?<![0-9+(])(?<![0-9][ .-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})(?![ .-]?[0-9])",
        gazetteers.PHONE_CUES,
        is_valid=lambda value: _extract_digits(value).rlike("^(?:[2-9]..[2-9]|0[1-9])"),
    ),
    _EntityType(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        gazetteers.SSN_CUES,
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    _EntityType(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9][A-Z0-9]{0,2})?+",
        gazetteers.ACCOUNT_CUES,
        _is_iban,
    ),
    _EntityType(
        "account", r"(?<![0-9+.])[0-9]{8,12}(?![\x20.-]?[0-9])", gazetteers.ACCOUNT_CUES
    ),
    _EntityType(
        "birthdate",
        rf"(?=[0-9])(?<![0-9])(?:(?:[0-9]{{1,2}}[./]){{2}}{_YEAR}|(?:19|20)[0-9]{{2}}(?:-[0-9]{{2}}){{2}}(?![0-9])"
        rf"|{_DAY} (?:de |of )?{_MONTH},? (?:de )?{_YEAR})|(?={_CAPITALISED} [0-9]){_MONTH} {_DAY},? {_YEAR}",
        gazetteers.BIRTH_CUES,
    ),
    _EntityType(
        "address",
        rf"(?<![0-9.-])[0-9]{{1,5}}+(?:(?: {_CAPITALISED}){{1,3}} {_STREET}| {_STREET}(?: {_CAPITALISED}){{1,3}})"
        rf"|(?=\p{{Lu}})(?<!\p{{L}})(?=[^0-9]{{4,60}}+[0-9])(?:\p{{Lu}}\p{{Ll}}{{2,30}}[ -]?{_STREET_ENDING}"
        rf"|{_STREET_OPENING}(?: del?| de la)?(?: {_CAPITALISED}){{1,3}},?) [0-9]{{1,4}}+[a-z]?",
        gazetteers.ADDRESS_CUES,
        is_listed=lambda value: value.rlike(
            f"{_STREET}|{_STREET_OPENING}|{_STREET_ENDING}"
        ),
    ),
    _EntityType(
        "host",
        r"(?=[23])(?<![0-9A-Za-z:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}+){2,7}+",
        gazetteers.HOST_CUES,
        is_valid=lambda value: value.rlike("^(?:[^:]++:){7}[^:]++$")
        | (F.regexp_count(value, F.lit("::")) == 1),
    ),
    _EntityType(
        "name",
        # Skip an unknown word before a given name and a family name: it is capitalised only because it starts the sentence.
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_AFTER_HONORIFIC}|(?={_NAME_WORD}{_NEXT_NAME_WORD})"
        rf"(?!(?!{_GIVEN_NAME}){_NAME_WORD} {_GIVEN_NAME} \p{{Lu}}))"
        rf"(?!{_keyword_pattern(gazetteers.TITLES)}){_NAME_WORD}(?:{_NEXT_NAME_WORD}){{0,2}}",
        gazetteers.TITLES,
        is_listed=_is_known_name,
        needs=rf" (?=\p{{Lu}})(?:(?<=\p{{Ll}} )|{_AFTER_HONORIFIC})",
    ),
)
RULE_BASED_KINDS = tuple(kind.name for kind in _ENTITY_TYPES if kind.certain)


def _vote_by_format(kind: _EntityType, span: Column) -> Column:
    return (
        F.when(kind.is_valid(span["value"]), 1).otherwise(-1)
        if kind.is_valid
        else F.lit(0)
    )


def _vote_by_repetition(kind: _EntityType, span: Column) -> Column:
    """Vote against likely placeholder values that repeat a single digit or word."""
    return (
        -span["value"]
        .rlike(r"^(?:\W*+(\d)(?:\W*+\1)++|.*?(?<!\S)(\p{L}++) \2(?: .*)?)$")
        .cast("int")
    )


def _vote_by_gazetteer(kind: _EntityType, span: Column) -> Column:
    return kind.is_listed(span["value"]).cast("int") if kind.is_listed else F.lit(0)


def _vote_by_stop_words(kind: _EntityType, span: Column) -> Column:
    return (
        -span["value"].rlike(_keyword_pattern(gazetteers.NAME_STOP_WORDS)).cast("int")
        if kind.name == "name"
        else F.lit(0)
    )


def _vote_by_cue(kind: _EntityType, span: Column) -> Column:
    """Vote for spans with a cue in their left context. For names, the title must directly precede the span."""
    return (
        span["before"]
        .rlike(
            _keyword_pattern(kind.cues)
            + (r"(?: is)?\W*$" if kind.name == "name" else "")
        )
        .cast("int")
    )


def _vote_by_negative_cue(kind: _EntityType, span: Column) -> Column:
    return (
        -span["before"]
        .rlike(_keyword_pattern(gazetteers.NON_PII_CUES) + r"(?i: number| no| id)?\W*$")
        .cast("int")
    )


def _vote_by_boundaries(kind: _EntityType, span: Column) -> Column:
    """Vote against spans embedded in a longer token or path."""
    return -(
        span["before"].rlike(r"[\p{L}\p{N}_/]\z")
        | span["after"].rlike(r"^[\p{L}\p{N}_/]")
    ).cast("int")


# Labeling functions and their reliability bounds. A valid format is weak evidence because part numbers can match it too.
_LABELERS = {
    "form": (_vote_by_format, (0.75, 0.9)),
    "monotony": (_vote_by_repetition, (0.9, 0.999)),
    "gazetteer": (_vote_by_gazetteer, (0.85, 0.999)),
    "common_words": (_vote_by_stop_words, (0.75, 0.999)),
    "cue": (_vote_by_cue, (0.85, 0.99)),
    "counter_cue": (_vote_by_negative_cue, (0.95, 0.999)),
    "surroundings": (_vote_by_boundaries, (0.9, 0.999)),
}


def fit_span_classifier(docs: DataFrame, text: str = "text") -> LabelModel:
    """Fit the labeling function reliabilities and the classifier on all candidate spans in ``docs``."""
    reliability_bounds = {name: bounds for name, (_, bounds) in _LABELERS.items()}
    candidates = docs.select(F.inline(let(sanitize_text(text), _candidate_spans)))
    return fit_label_model(
        candidates,
        reliability_bounds,
        len(_ENTITY_TYPES) * (1 + _SHAPE_BUCKETS + _WORD_BUCKETS),
    )


def find_pii(
    docs: DataFrame, model: LabelModel | None = None, text: str = "text"
) -> DataFrame:
    """Add ``personal_data``: each span's ``kind``, ``start`` and exclusive ``end`` in code points, and ``probability``.

    Spans of the ``RULE_BASED_KINDS`` (email, ip, card, phone) are reported if and only if their format is valid. Other
    kinds (telephone without a country code, ssn, iban, account, birthdate, address, host for a public IPv6 address,
    name) require at least one positive vote and a positive classifier prediction. Spans are ordered by kind as listed
    here, then by start; different kinds may overlap.

    If ``model`` is omitted, one is first fitted on all of ``docs``. Each text is then scanned in full without a shuffle,
    so duplicate rows get identical results and empty input yields empty output. Null and empty texts have no spans.
    Input columns are preserved, except that an existing ``personal_data`` column is overwritten.
    """
    return docs.withColumn(
        "personal_data", _accepted_spans(text, model or fit_span_classifier(docs, text))
    )


def redact_pii(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    model: LabelModel | None = None,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with ``placeholder``, preserving all rows, other columns and null texts."""
    spans_col = unique_column_name(docs, "personal_data")
    scanned = docs.withColumn(
        spans_col, _accepted_spans(text, model or fit_span_classifier(docs, text))
    )
    return scanned.withColumn(
        text, redact(F.col(text), F.col(spans_col), placeholder)
    ).drop(spans_col)


def _accepted_spans(text: str, model: LabelModel) -> Column:
    def score_span(span: Column) -> Column:
        return span.withField(
            "probability", model.probability(span["votes"], span["features"])
        )

    def is_pii(span: Column) -> Column:
        has_valid_format = span["votes"][list(_LABELERS).index("form")] > 0
        is_likely_pii = F.array_contains(span["votes"], 1) & (span["probability"] > 0.5)
        return F.when(span["kind"].isin(*RULE_BASED_KINDS), has_valid_format).otherwise(
            is_likely_pii
        )

    accepted = F.filter(
        F.transform(let(sanitize_text(text), _candidate_spans), score_span), is_pii
    )
    return F.transform(accepted, lambda span: span.dropFields("votes", "features"))


def _candidate_spans(text: Column) -> Column:
    """Return all candidate spans with their ``votes`` and ``features``, ordered by kind and start."""
    by_prefilter: dict[str, list[Column]] = {}
    for kind_index, kind in enumerate(_ENTITY_TYPES):
        by_prefilter.setdefault(kind.needs, []).append(
            _label_matches(text, kind, kind_index)
        )
    return F.concat(
        *(
            F.when(text.rlike(regex), F.concat(*spans)).otherwise(F.array())
            for regex, spans in by_prefilter.items()
        )
    )


def _label_matches(text: Column, kind: _EntityType, kind_index: int) -> Column:
    def label_span(span: Column) -> Column:
        votes = F.array(*(labeler(kind, span) for labeler, _ in _LABELERS.values()))
        return F.struct(
            F.lit(kind.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            votes.alias("votes"),
            _extract_features(span, kind_index).alias("features"),
        )

    return F.transform(_matches_in_context(text, kind.pattern), label_span)


def _extract_features(span: Column, kind_index: int) -> Column:
    """Return classifier feature indices: the kind, plus per-kind hash buckets for the span's shape and preceding word."""
    shape = F.regexp_replace(
        F.regexp_replace(span["value"], r"\p{L}+", "a"), "[0-9]", "9"
    )
    previous_word = F.lower(F.regexp_extract(span["before"], r"(\p{L}++)\P{L}*+$", 1))
    offset = kind_index * (1 + _SHAPE_BUCKETS + _WORD_BUCKETS)
    return F.array(
        F.lit(offset),
        offset + 1 + F.pmod(F.hash(shape), F.lit(_SHAPE_BUCKETS)),
        offset
        + 1
        + _SHAPE_BUCKETS
        + F.pmod(F.hash(previous_word), F.lit(_WORD_BUCKETS)),
    )


def _matches_in_context(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, with the context ``before`` and ``after`` it.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, 1).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(let(segment_lengths, _prefix_sums), build_span)

    def add_context(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(extract_matches(text, pattern), add_context)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array with a Hillis-Steele scan: pass k adds element i - 2**k to element i."""

    def add_shifted(sums: Column, power: Column) -> Column:
        shift = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1)
    return F.aggregate(passes, numbers, add_shifted)
