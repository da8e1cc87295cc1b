"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from plumewatch.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    sanitized_text,
    extract_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The commonest function words of each language.
STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to a in is that it for was on with as be by at this are from or have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y a los del se las por un para con no una su al es",
}
STOP_WORDS = tuple(dict.fromkeys(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split()))

# What a rule can test: each measure is one count divided by another.
METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeated_word_ratio": ("n_repeat_words", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """One row of a threshold table. Both bounds are allowed values, and None is no bound."""

    measure: str
    lowest: float | None = None
    highest: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {sorted(METRICS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Whether a text with these counts lies outside the bounds."""
        value = _compute_metric(counts, self.measure)
        return coalesce((value < self.lowest) | (value > self.highest), lit(False))


# After the rules of Rae et al., "Scaling Language Models" (2021), loosened for four languages.
DEFAULT_RULES = (
    Rule("mean_word_length", lowest=3, highest=12),
    Rule("symbols_per_word", highest=0.1),
    Rule("stop_word_ratio", lowest=0.02),
    Rule("letter_ratio", lowest=0.6),
    Rule("capital_ratio", highest=0.5),
    Rule("duplicate_line_ratio", highest=0.5),
    Rule("bullet_line_ratio", highest=0.9),
    Rule("ellipsis_line_ratio", highest=0.3),
)


def assess(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count, measure and judge every row's whole text, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in a
    three-word window that the text has more than once), ``base_failed`` (under 50 words, or over
    half of them repeated), ``kept``, the ``failed_rules`` and each of :data:`MEASURES`.

    A null text is empty: its counts and measures are 0 and it is not kept. No text is too long.
    Each row is judged alone, whether its id is null or repeated, and other columns are ignored.
    """
    report = _build_quality_report(rules, stop_words).alias("report")
    return docs.select("doc_id", report).select("doc_id", "report.*")


def keep_good(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`assess` keeps, with all their columns unchanged."""
    return docs.filter(_build_quality_report(rules, stop_words)["kept"])


def _build_quality_report(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    def judge(counts: Column) -> Column:
        base_failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        names = [when(rule.is_broken(counts), rule.measure) for rule in rules]
        failed_rules = array_compact(array(*names).cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in _REPORTED_COUNTS),
            base_failed.alias("base_failed"),
            (~base_failed & (size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
            *(_compute_metric(counts, name).alias(name) for name in METRICS),
        )

    text = sanitized_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(
        text.alias("text"), extract_words(text).alias("words"), lines.alias("lines")
    )
    return evaluate_once(
        evaluate_once(parts, lambda bound: _compute_counts(bound, stop_words)), judge
    )


def _compute_metric(counts: Column, name: str) -> Column:
    part, whole = METRICS[name]
    return counts[part] / greatest(counts[whole], lit(1))


def _compute_counts(parts: Column, stop_words: Sequence[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]

    def characters(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    spellings = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_letters": characters(r"\p{L}+"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(sorted(spellings)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lines_like(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"(\.\.\.|…)\s*+$"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sorting the three-word windows makes equal ones neighbours, in n log n for n words."""
    count = size(words) - 2
    windows = transform(
        sequence(lit(0), count - 1),
        lambda i: struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )

    def count_covered(ordered: Column) -> Column:
        repeats = F.filter(
            sequence(lit(1), count - 1),
            lambda i: ordered[i]["words"] == ordered[i - 1]["words"],
        )
        covered = transform(
            repeats,
            lambda i: array(
                *(ordered[j]["at"] + step for j in (i - 1, i) for step in range(3))
            ),
        )
        return size(array_distinct(flatten(covered)))

    return when(count > 1, evaluate_once(sort_array(windows), count_covered)).otherwise(
        0
    )
