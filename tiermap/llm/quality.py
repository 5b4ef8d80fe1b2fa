"""Score document quality with weak supervision, using only native Spark SQL expressions.

Each rule labels a document as good or bad, or abstains. Expectation-maximisation estimates rule accuracies from their
agreement across the corpus, and documents are filtered on their posterior probability of being good. Unlike a filter
that requires every rule to pass, a single negative vote does not automatically reject a document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.llm.frames import text_or_empty, unique_column_name, expand_struct
from tiermap.llm.label_model import (
    ABSTAIN,
    MAX_LABELERS,
    NO,
    YES,
    LabelModel,
    fit_label_model,
)
from tiermap.sources.scratch import materialize_scratch_table

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8

# Common English insults.
_INSULTS = [
    "idiot",
    "moron",
    "imbecile",
    "stupid",
    "dumb",
    "loser",
    "jerk",
    "clown",
    "scum",
    "pathetic",
    "worthless",
]

# Signals computed by counting regex matches in the text.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}",
    "n_odd_words": r"(?:[^\s\p{L}\p{M}\p{N}.,;:!?'’\"()-]|[!?]{2})\S*+",
    "n_short_words": r" \p{Ll}{1,3}+(?= )",
    "n_sentences": r"[.!?。](?![!-~])",
}

# Hard filter: documents matching this predicate are rejected regardless of the rule votes.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A labeling rule that votes NO if `bad` is true, otherwise YES if `good` is true, and otherwise abstains.

    Both are SQL predicates over the fields returned by `compute_text_signals`.
    """

    name: str
    bad: str
    good: str = "false"


RULES = (
    QualityRule(
        "symbols",
        bad="n_symbols > 2 + 0.1 * n_words",
        good="n_symbols <= 0.02 * n_words",
    ),
    QualityRule(
        "shouting",
        bad="n_capital_runs > 2 + 0.3 * n_words",
        good="n_capital_runs <= 0.1 * n_words",
    ),
    QualityRule(
        "mark_runs",
        bad="n_mark_runs > 2 + 0.1 * n_words",
        good="n_mark_runs <= 0.02 * n_words",
    ),
    QualityRule(
        "odd_words",
        bad="n_odd_words > 2 + 0.2 * n_words",
        good="n_odd_words <= 0.1 * n_words",
    ),
    QualityRule(
        "no_function_words",
        bad="n_short_words + 1 < 0.08 * n_words",
        good="n_short_words + 1 >= 0.15 * n_words",
    ),
    QualityRule(
        "no_sentences",
        bad="n_words > 100 * (n_sentences + 1)",
        good="n_words <= 40 * (n_sentences + 1)",
    ),
    QualityRule(
        "word_length",
        bad="word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
        good="word_chars <= 10 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        bad="n_dup_lines > 1 + 0.3 * n_lines",
        good="n_dup_lines <= 0.1 * n_lines",
    ),
    QualityRule(
        "repeated_passages",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words <= 0.1 * n_words",
    ),
    QualityRule(
        "stuttering",
        bad="n_stutters > 2 + 0.15 * n_words",
        good="n_stutters <= 1 + 0.05 * n_words",
    ),
    QualityRule(
        "vocabulary",
        bad="n_distinct_words < 0.6 * pow(n_words, 0.8)",
        good="n_distinct_words >= pow(n_words, 0.8)",
    ),
    QualityRule("insults", bad="n_insults > 0"),
)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Spark would otherwise recompute it on every lambda use."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, given the window hashes in document order."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words),
            F.lit(0),
            lambda acc, count: acc + count,
        )

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_unique, 0).otherwise(
        _let(_let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the text statistics used by the quality rules. Words are delimited by ASCII whitespace.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that
    duplicate an earlier line. `n_repeat_words` counts words covered by an eight-word window that occurs more than once,
    and `n_stutters` counts words equal to the previous word. Words and windows are compared by 64-bit hashes.
    """

    def build_signals_struct(words: Column, hashes: Column, lines: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - _WINDOW_WORDS + 1, F.lit(0))
        )
        windows = F.transform(
            start_hashes,
            lambda _, start: F.xxhash64(F.slice(hashes, start + 1, _WINDOW_WORDS)),
        )
        insults = [
            form + suffix
            for word in _INSULTS
            for form in (word, word.title())
            for suffix in ("", *".,!")
        ]
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(windows, _count_repeated_words),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_stutters": F.size(
                F.filter(hashes, lambda word_hash, i: word_hash == F.get(hashes, i - 1))
            ),
            "n_insults": F.size(F.filter(words, lambda word: word.isin(insults))),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in _PATTERNS.items()
            },
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in signals.items())
        )

    def compute_from_words(words: Column) -> Column:
        non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return _let(
            word_hashes,
            lambda hashes: _let(
                non_blank_lines,
                lambda lines: build_signals_struct(words, hashes, lines),
            ),
        )

    return _let(F.regexp_extract_all(text, F.lit(_WORD), 0), compute_from_words)


def fit_rule_model(votes_df: DataFrame, rules: Sequence[QualityRule]) -> LabelModel:
    """Estimate rule accuracies from the `votes` column, deduplicating documents by `text_hash`."""
    counts_df = votes_df.groupBy("votes").agg(F.count_distinct("text_hash"))
    vote_counts = {tuple(votes): num_texts for votes, num_texts in counts_df.collect()}
    return fit_label_model(
        vote_counts, len(rules), usual=YES, is_contested=lambda votes: NO in votes
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    carry: Sequence[str] = ("*",),
    text_col: str = "text",
) -> DataFrame:
    """Score each document. Return the pass-through columns in `carry`, the `compute_text_signals` fields and:

    - `objections`: the names of the rules that voted NO;
    - `quality`: the posterior probability that the document is good;
    - `base_failed`: whether it matches the `BASE_FAILURE` hard filter;
    - `kept`: whether `base_failed` is false and `quality` is at least `threshold`.

    Null or empty text has no words and is rejected. Texts are never truncated, and identical texts get identical
    results. The input is scanned once: the signals are materialized with the `carry` columns before fitting the model.
    """
    if not 0 < len(rules) <= MAX_LABELERS:
        raise ValueError(f"Give 1 to {MAX_LABELERS} rules")
    votes = F.array(
        *(
            F.when(F.expr(rule.bad), NO).when(F.expr(rule.good), YES).otherwise(ABSTAIN)
            for rule in rules
        )
    )
    signals_df = docs.select(
        F.struct(*carry).alias("carried"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
        compute_text_signals(text_or_empty(text_col)).alias("signals"),
    )
    votes_df = (
        materialize_scratch_table(signals_df, "signals")
        .select("*", "signals.*")
        .withColumn("votes", votes)
    )

    quality = fit_rule_model(votes_df, rules).probability_column(F.col("votes"))
    result_struct = F.struct(
        "signals.*",
        F.filter(
            F.lit([rule.name for rule in rules]), lambda _, i: F.col("votes")[i] == NO
        ).alias("objections"),
        quality.alias("quality"),
        F.expr(BASE_FAILURE).alias("base_failed"),
        (~F.expr(BASE_FAILURE) & (quality >= threshold)).alias("kept"),
    )
    temp_col = unique_column_name(docs, "_verdict")
    return expand_struct(
        votes_df.select("carried.*", result_struct.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all input columns unchanged."""
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_quality(packed_df, rules, threshold, carry=["row"])
        .filter("kept")
        .select("row.*")
    )
