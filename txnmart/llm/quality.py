"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

Implemented as a single projection of built-in functions. There is no shuffle to be affected by skew or executor loss.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from txnmart.llm.frames import let_bind
from txnmart.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation that ends a sentence or introduces a list, followed by any closing quotes and brackets.
SENTENCE_END_PATTERN = r"""[.!?:;…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/](?=\s|$)"
# UI labels that mark a line as navigation when it contains nothing else.
MENU_CAPTIONS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
# Longer lines containing one of these phrases are treated as prose about the topic rather than boilerplate.
MAX_BOILERPLATE_CHARS = 200


def is_navigation(line: Column) -> Column:
    """Check for a lone UI label, or a menu with two or more separators and items averaging at most 25 characters."""
    is_menu = let_bind(
        _count(line, MENU_SEPARATOR_PATTERN),
        lambda n_separators: (n_separators >= 2)
        & (length(line) <= 25 * (n_separators + 1)),
    )
    return is_menu | line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_CAPTIONS)})\W*+$")


def is_boilerplate(line: Column) -> Column:
    return (length(line) <= MAX_BOILERPLATE_CHARS) & lower(line).rlike(
        "|".join(BOILERPLATE_PHRASES)
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation, or is over 10% symbols and repeated ``!`` or ``?``."""
    return ~line.rlike(SENTENCE_END_PATTERN) | (
        10 * (_count(line, SYMBOL_PATTERN) + 2 * _count(line, "[!?][!?]"))
        > length(line)
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and thresholds. A line matching any of ``line_rules`` is removed and counted under the first match."""

    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=LINE_RULES.copy
    )
    max_lost_pct: int = 30
    min_words: int = 50
    max_repeated_pct: int = 50


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute quality metrics for every input row, including duplicates and null ids. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
      an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram), computed on the original text;
    - ``base_failed``: whether the document has too few words or too many repeated words;
    - ``clean_text`` (the text with failing lines removed), ``removed_lines`` (counts per rule) and ``lost_chars``;
    - ``kept``: whether the document is not ``base_failed`` and lost at most ``max_lost_pct`` percent of its characters.

    Null text is treated as empty, so it fails the minimum word count. Blank lines are never removed.
    """
    return docs.select("doc_id", inline(array(_build_assessment(policy))))


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all input columns and ``text`` replaced by the cleaned text."""
    # The generator blocks predicate pushdown, which would duplicate the whole assessment expression in the filter.
    assessed = docs.select(
        struct("*").alias("row"), inline(array(_build_assessment(policy)))
    )
    return (
        assessed.filter("kept")
        .select(col("row").withField("text", col("clean_text")).alias("row"))
        .select("row.*")
    )


def _build_assessment(policy: QualityPolicy) -> Column:
    text = coalesce("text", lit(""))

    def build_result(words: Column, lines: Column) -> Column:
        too_repetitive = (
            100 * words["n_repeat_words"] > policy.max_repeated_pct * words["n_words"]
        )
        base_failed = (words["n_words"] < policy.min_words) | too_repetitive
        within_loss_limit = 100 * lines["lost_chars"] <= policy.max_lost_pct * length(
            text
        ).cast("long")
        return _named_struct(
            n_words=words["n_words"],
            word_chars=words["word_chars"],
            n_symbols=_count(text, SYMBOL_PATTERN),
            n_dup_lines=lines["n_dup_lines"],
            n_repeat_words=words["n_repeat_words"],
            base_failed=base_failed,
            kept=~base_failed & within_loss_limit,
            lost_chars=lines["lost_chars"],
            removed_lines=lines["removed_lines"],
            clean_text=lines["clean_text"],
        )

    metrics = _named_struct(
        words=let_bind(split_words(text), _compute_word_stats),
        lines=_clean_lines(text, policy.line_rules),
    )
    return let_bind(metrics, lambda stats: build_result(stats["words"], stats["lines"]))


def _compute_word_stats(words: Column) -> Column:
    return _named_struct(
        n_words=_size(words),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_repeat_words=when(size(words) > 3, _count_repeated_words(words)).otherwise(0),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        return _named_struct(
            words=concat_ws(" ", words[start], words[start + 1], words[start + 2]),
            at=start,
        )

    def count_covered_positions(trigrams: Column) -> Column:
        def get_positions(index: Column) -> Column:
            return array(
                *(
                    trigrams[index - lag]["at"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        indices = sequence(lit(1), size(trigrams) - 1)
        duplicate_indices = F.filter(
            indices,
            lambda index: trigrams[index]["words"] == trigrams[index - 1]["words"],
        )
        return _size(
            array_distinct(flatten(transform(duplicate_indices, get_positions)))
        )

    return let_bind(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_positions,
    )


def _clean_lines(
    text: Column, rules: Mapping[str, Callable[[Column], Column]]
) -> Column:
    def apply_rules(line: Column) -> Column:
        failures = (when(predicate(line), name) for name, predicate in rules.items())
        return _named_struct(
            line=line,
            failure=when(
                line.rlike(WORD_PATTERN), coalesce(*failures, lit(None).cast("string"))
            ),
        )

    def summarize(results: Column) -> Column:
        non_blank_lines = F.filter(
            results["line"], lambda line: line.rlike(WORD_PATTERN)
        )
        removed = F.filter(results, lambda result: result["failure"].isNotNull())
        return _named_struct(
            n_dup_lines=let_bind(
                non_blank_lines,
                lambda lines: _size(lines) - _size(array_distinct(lines)),
            ),
            lost_chars=length(concat_ws("", removed["line"])).cast("long"),
            removed_lines=_named_struct(
                **{name: _count_occurrences(results["failure"], name) for name in rules}
            ),
            clean_text=concat_ws(
                "\n",
                F.filter(results, lambda result: result["failure"].isNull())["line"],
            ),
        )

    return let_bind(transform(split(text, "\n"), apply_rules), summarize)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _count_occurrences(values: Column, target: str) -> Column:
    return _size(F.filter(values, lambda value: value == target))
