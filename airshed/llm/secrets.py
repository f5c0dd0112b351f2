"""Detect and redact credentials in text using only built-in column functions.

Regex patterns match known secret formats. In addition, a window slides over every long run of
hexadecimal or base64 characters. A run is reported if any window's Shannon entropy reaches the
threshold for its character class and no allow-list entry matches it. Rows are processed
independently with no shuffle, and a text with n findings takes O(n log n) steps.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    get,
    greatest,
    instr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from airshed.llm.frames import sanitize_text

ENTROPY_KIND = "entropy"
MASK = "[SECRET]"

# Fixed-point scale for sums of c * log2(c), to avoid floating-point drift as the window slides.
_UNITS_PER_BIT = 2**32


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a secret format. ``group`` must capture at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used in keys, with its sliding window size and entropy threshold in bits."""

    alphabet: str
    window: int
    min_entropy: float


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access key ids, and long lowercase hex strings.
SECRET_PATTERNS = (
    SecretPattern("assign", f"(?i){_ASSIGNMENT_PATTERN}", group=2, min_length=6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_entropy=4.1
    ),
    CharacterClass(string.hexdigits, window=20, min_entropy=3.0),
)

# High-entropy false positives: UUIDs, plain numbers, multi-word identifiers or paths,
# placeholders, and sequential characters.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]++(?![A-Za-z])|[/_+-])++$",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex patterns and an entropy check for each character class.

    The allow-list applies only to entropy findings and never suppresses a pattern match.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and :meth:`spans` for every row, including duplicates and null ids."""
        return docs.select("doc_id", self.spans().alias("spans"))

    def spans(self, text: str | Column = "text") -> Column:
        """Return a text's secrets as ``kind``, ``start`` and exclusive ``end`` in code points.

        Spans are sorted by start, then by pattern order. Matches of the same pattern are leftmost
        and non-overlapping. A high-entropy run is omitted if an earlier span covers it. A null
        or empty text has no spans.
        """
        return _evaluate_once(sanitize_text(text), self._spans)

    def masked(self, text: str | Column = "text", mask: str = MASK) -> Column:
        """Replace each secret with ``mask``, merging overlapping spans. Nulls are preserved."""

        def apply_mask(spans: Column) -> Column:
            redacted = _evaluate_once(
                split(text, ""),
                lambda characters: _redact_spans(characters, spans, mask),
            )
            return when(size(spans) > 0, redacted)

        return coalesce(_evaluate_once(self.spans(text), apply_mask), text)

    def redact(self, docs: DataFrame, mask: str = MASK) -> DataFrame:
        """Mask secrets in ``text`` and recompute ``n_chars`` if that column exists."""
        redacted = docs.withColumn("text", self.masked(mask=mask))
        if "n_chars" not in docs.columns:
            return redacted
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        return redacted.withColumn("n_chars", coalesce(length, "n_chars"))

    def _spans(self, text: Column) -> Column:
        findings = [
            (pattern.kind, _find_secret_matches(text, pattern))
            for pattern in self.shapes
        ]
        findings += [
            (ENTROPY_KIND, self._random_runs(text, char_class))
            for char_class in self.classes
        ]
        ranked = (
            _to_labelled_spans(matches, kind, rank)
            for rank, (kind, matches) in enumerate(findings)
        )

        def should_report(span: Column) -> Column:
            return (span["kind"] != ENTROPY_KIND) | (span["end"] > span["reach"])

        reported = F.filter(
            _evaluate_once(sort_array(concat(*ranked)), _with_previous_max_end),
            should_report,
        )
        return transform(reported, lambda span: span.dropFields("rank", "reach"))

    def _random_runs(self, text: Column, char_class: CharacterClass) -> Column:
        def is_likely_secret(match: Column) -> Column:
            is_allowed = lit(False)
            for pattern in self.allow_list:
                is_allowed |= match["value"].rlike(pattern)
            return ~is_allowed & (
                max_window_entropy(match["value"], char_class) >= char_class.min_entropy
            )

        run_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        return F.filter(_find_regex_matches(text, run_pattern), is_likely_secret)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a ``char_class`` run, in bits per character.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step
    updates the counts of the incoming and outgoing characters and their two terms in the sum.
    The result is null for a run shorter than the window.
    """
    terms = [
        round(c * log2(max(c, 1)) * _UNITS_PER_BIT)
        for c in range(char_class.window + 1)
    ]
    deltas = F.array(
        *[lit(curr - prev).cast("bigint") for prev, curr in zip(terms, terms[1:])]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(codes: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts, incoming = state["counts"], codes[index]
            outgoing = coalesce(get(codes, index - char_class.window), lit(-1))
            decrement = coalesce(get(deltas, get(counts, outgoing) - 1), lit(0))
            total = (
                state["total"]
                - decrement
                + deltas[counts[incoming] - _indicator(incoming == outgoing)]
            )
            min_total = when(
                index >= char_class.window - 1, least(state["lowest"], total)
            )
            updated_counts = transform(
                counts,
                lambda n, code: n
                + _indicator(code == incoming)
                - _indicator(code == outgoing),
            )
            return make_state(updated_counts, total, min_total)

        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, lit(0).cast("bigint"), lit(None).cast("bigint")
        )
        return aggregate(
            transform(codes, lambda _, index: index), initial_state, slide_window
        )["lowest"]

    codes = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return log2(char_class.window) - _evaluate_once(codes, compute_min_total) / (
        char_class.window * _UNITS_PER_BIT
    )


def _find_secret_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        value = regexp_extract(
            match["value"], secret_pattern.pattern, secret_pattern.group
        )
        return F.length(value) >= secret_pattern.min_length

    return F.filter(_find_regex_matches(text, secret_pattern.pattern), is_long_enough)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` and ``end``, using a prefix sum of match and gap lengths."""

    def with_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = when(size(values) > 0, _prefix_scan(segment_lengths, add)).otherwise(
            F.array()
        )
        return arrays_zip(values.alias("value"), ends.alias("end"))

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def _to_labelled_spans(matches: Column, kind: str, rank: int) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match["end"] - F.length(match["value"])).alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _with_previous_max_end(spans: Column) -> Column:
    """Add ``reach``, the maximum end of all preceding spans, to spans sorted by start."""
    previous_ends = F.slice(array_prepend(spans["end"], 0), 1, size(spans))
    max_ends = _prefix_scan(previous_ends, greatest)
    return zip_with(
        spans, max_ends, lambda span, max_end: span.withField("reach", max_end)
    )


def _redact_spans(characters: Column, spans: Column, mask: str) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(characters, start + 1, end - start), "")

    def build_masked_segment(span: Column) -> Column:
        prefix = slice_text(span["reach"], span["start"])
        return when(span["start"] >= span["reach"], concat(prefix, lit(mask)))

    suffix = slice_text(array_max(spans["end"]), size(characters))
    return concat(
        array_join(transform(_with_previous_max_end(spans), build_masked_segment), ""),
        suffix,
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each level (Hillis-Steele)."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), F.log2(size(array) + 1).cast("int"))

    return _evaluate_once(
        values, lambda array: aggregate(get_levels(array), array, scan_level)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested functions reuse it."""
    return transform(F.array(value), lambda x: func(x))[0]


def _indicator(condition: Column) -> Column:
    return condition.cast("int")
