"""Short-circuiting document quality filters, implemented with built-in SQL functions only.

Rule order affects cost but not which documents are kept, because evaluation stops at the first rule that rejects a
document. Rules are therefore profiled on a sample and ordered by rejections per unit of time.

A word is a run of characters other than space and U+0009 to U+000D. Lines are delimited by line feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.tasks import temp_column_name
from clickledger.workspace import stage

# A rule is a predicate over ``text`` and the metrics from :func:`measures`. True means the document is rejected.
Rule = Callable[[Mapping[str, Column]], Column]

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "many_symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "odd_word_length": lambda m: ~m["word_chars"].between(
        2 * m["n_words"], 15 * m["n_words"]
    ),
    "repeated_lines": lambda m: (m["n_dup_lines"] > 0)
    & (100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    "few_letters": lambda m: 100 * m["n_non_letters"] > 40 * m["word_chars"],
    "mostly_capitals": lambda m: 100 * m["n_capitals"] > 60 * m["word_chars"],
    "broken_encoding": lambda m: 100 * m["n_replacement_marks"] > m["word_chars"],
    "placeholder_text": lambda m: m["text"].contains("Lorem ipsum")
    | m["text"].contains("lorem ipsum"),
}

_POSITION_BITS = 32


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime per sampled document and its rejection rate among documents that pass the preceding rules."""

    name: str
    nanoseconds: float
    rejected_share: float


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Evaluate the rules on each full ``text``, adding ``kept``, ``rejected_by`` and the metrics named in ``report``.

    Reported metrics are computed for every document; others only when a document reaches a rule that needs them. Rule
    order is chosen by profiling about ``sample_rows`` documents. Because timings vary, ``rejected_by`` may differ
    between runs for a document that fails several rules, but ``kept`` is deterministic.

    Null text is treated as empty, with all metrics 0, and a rule that evaluates to null does not reject. Rows are
    processed independently, so duplicates get identical results and other columns are unconstrained. Existing output
    columns are overwritten. Empty input returns no rows.
    """
    metric_exprs = measures(F.col("text"))
    metrics_df = docs.withColumns({name: metric_exprs[name] for name in report})
    rule_inputs = metric_exprs | {name: F.col(name) for name in report}
    predicates = {name: rule(rule_inputs) for name, rule in rules.items()}

    sample_df = stage(
        docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        ),
        "rule-sample",
    )
    ordered_rules = estimate_rules(
        sample_df.withColumns({name: metric_exprs[name] for name in report}), predicates
    )
    # coalesce short-circuits: Spark evaluates its arguments in order and stops at the first non-null value.
    first_failed_rule = F.coalesce(
        *[F.when(predicates[rule.name], rule.name) for rule in ordered_rules],
        F.lit(None).cast("string"),
    )
    return metrics_df.withColumn("rejected_by", first_failed_rule).withColumn(
        "kept", F.isnull("rejected_by")
    )


def estimate_rules(
    sample_df: DataFrame, predicates: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Profile each rule on every row of a small sample and return the estimates in evaluation order."""
    if not predicates:
        return []
    row_id_col = temp_column_name()
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime"))
    indexed_df = stage(
        sample_df.withColumn(row_id_col, F.monotonically_increasing_id()), "rule-trials"
    )

    def profile_rule(name: str) -> DataFrame:
        timing = F.struct(
            nano_time.alias("began"),
            predicates[name].alias("rejects"),
            nano_time.alias("ended"),
        )
        return indexed_df.select(
            F.lit(name).alias("rule"), row_id_col, F.inline(F.array(timing))
        )

    timings_by_rule = reduce(
        DataFrame.unionByName, map(profile_rule, predicates)
    ).groupBy("rule")
    elapsed_ns = F.col("ended").cast("long") - F.col("began").cast("long")
    # Use the median to exclude outliers from compilation and GC pauses.
    results = timings_by_rule.agg(
        F.median(elapsed_ns),
        F.collect_list(F.when(F.col("rejects"), F.col(row_id_col))),
        F.count("*"),
    ).collect()
    costs = dict.fromkeys(predicates, 1.0) | {
        name: max(cost, 1.0) for name, cost, _, _ in results
    }
    rejected_ids = {name: set() for name in predicates} | {
        name: set(ids) for name, _, ids, _ in results
    }
    return order_rules(costs, rejected_ids, results[0][-1] if results else 0)


def order_rules(
    costs: Mapping[str, float], rejected_ids: Mapping[str, set[int]], n_rows: int
) -> list[RuleEstimate]:
    """Greedily order rules by remaining rows rejected per unit cost, breaking ties by lowest cost."""
    ordered_rules, excluded_ids, remaining_rules = [], set(), list(costs)
    while remaining_rules:
        best = max(
            remaining_rules,
            key=lambda name: (
                len(rejected_ids[name] - excluded_ids) / costs[name],
                -costs[name],
            ),
        )
        ordered_rules.append(
            RuleEstimate(
                best,
                costs[best],
                len(rejected_ids[best] - excluded_ids)
                / max(n_rows - len(excluded_ids), 1),
            )
        )
        excluded_ids |= rejected_ids[best]
        remaining_rules.remove(best)
    return ordered_rules


def measures(text: Column) -> dict[str, Column]:
    """Build the metrics used by the rules. Each is a single expression, so it costs nothing in a skipped branch.

    ``word_chars`` counts code points in words, and ``n_lines`` counts non-blank lines. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by any repeated trigram.
    """
    text = F.coalesce(text, F.lit(""))
    # Replacing and splitting on literal characters is several times faster than using a regex.
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    words = F.array_remove(F.split(normalized_text, " "), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.replace(normalized_text, F.lit(" "))),
        "n_symbols": _count_matching_chars(text, f"[{SYMBOLS}]"),
        "n_lines": F.size(lines),
        "n_dup_lines": _bind_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _bind_once(words, _words_in_duplicate_ngrams),
        "n_non_letters": _count_matching_chars(text, r"[^\p{L}\s\p{M}]"),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
        "n_replacement_marks": F.when(
            text.contains("�"), _count_matching_chars(text, "�")
        ).otherwise(0),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(character_class), 0))


def _words_in_duplicate_ngrams(words: Column) -> Column:
    """Count words in duplicate n-grams, sorting by hash to find candidates and then by text to verify them."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _entries_with_duplicate_keys(
        F.transform(starts, pack_hash_and_position),
        lambda entry: F.shiftright(entry, _POSITION_BITS),
    )
    duplicates = _entries_with_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry["phrase"]
    )
    word_positions = F.transform(
        duplicates,
        lambda entry: F.sequence(entry["start"], entry["start"] + REPEAT_WINDOW - 1),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        F.size(F.array_distinct(F.flatten(word_positions))),
    ).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, index: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, index - 1))) | (
                key(entry) == key(F.get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, matches_neighbour)

    return _bind_once(F.sort_array(entries), filter_adjacent_duplicates)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. If inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
