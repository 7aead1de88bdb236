"""Test quality metrics against a pure Python reference, plus rule ordering and short-circuit evaluation."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clickledger.llm import quality_rules
from clickledger.llm.quality_rules import (
    BASE_MEASURES,
    RULES,
    apply_rules,
    estimate_rules,
    measures,
    order_rules,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, collect_sorted_rows

CLEAN_TEXT = generate_text(0, 120)

# One synthetic text per rule, each violating only that rule.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 30)] * 2),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "repeated_lines": "".join(
        f"{generate_text(line, 30)}\nhome\nhome\n" for line in range(4)
    ),
    "few_letters": " ".join(f"{word}12345" for word in CLEAN_TEXT.split()),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "broken_encoding": CLEAN_TEXT.replace("e", "�"),
    "placeholder_text": f"{CLEAN_TEXT} Lorem ipsum",
}


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_rows_match_reference_metrics_and_preserve_other_columns(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                "a a a",
                "a a a a",
                "a b c x a b c",
                "ab c d a bc d",
            ]
        ),
    ]
    evaluated_df = apply_rules(
        add_conflicting_columns(documents(spark, rows), "kept n_words n_lines rule"),
        report=BASE_MEASURES,
    )
    result = evaluated_df.collect()
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert tuple(row[name] for name in BASE_MEASURES) == reference_quality_metrics(
            row["text"]
        )
        assert row["kept"] == (row["rejected_by"] is None) and row["n_lines"] == "mine"
        assert row["text"] or not row["kept"]
    assert "Python" not in physical_plan(evaluated_df)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        quality_rules.F, "xxhash64", lambda *words: F.lit(1).cast("long")
    )
    docs = documents(spark, [(1, "a b c d e f"), (2, "a b c d a b c")])
    assert collect_sorted_rows(
        docs.select("doc_id", measures(F.col("text"))["n_repeat_words"])
    ) == [(1, 0), (2, 6)]


def test_each_rule_rejects_its_violation_and_accepts_clean_texts(spark):
    half_repeated = " ".join(
        [generate_text(3, 25), generate_text(4, 50), generate_text(3, 25)]
    )
    clean_texts = [
        CLEAN_TEXT,
        generate_text(5, 50),
        generate_text(6, 200, "de"),
        generate_text(7, 200, "ru"),
        half_repeated,
    ]
    evaluated_df = apply_rules(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *clean_texts]))
    )
    assert [
        rejected_by
        for _, rejected_by in collect_sorted_rows(evaluated_df, "doc_id", "rejected_by")
    ] == [*RULES, *[None] * len(clean_texts)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 100.0, "cheap": 1.0, "echo": 2.0, "rare": 3.0, "idle": 0.5}
    rejected_ids = {
        "dear": set(range(9)),
        "cheap": set(range(5)),
        "echo": set(range(5)),
        "rare": {9},
        "idle": set(),
    }
    ordered_rules = order_rules(costs, rejected_ids, 10)
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "rare",
        "dear",
        "idle",
        "echo",
    ]
    assert [rule.rejected_share for rule in ordered_rules] == [0.5, 0.2, 1.0, 0.0, 0.0]


def test_faster_rule_runs_first_when_selectivity_is_equal(spark):
    sample_df = documents(
        spark, [(seed, generate_text(seed, 2000)) for seed in range(30)]
    )
    text = F.col("text")
    predicates = {
        "slow": measures(text)["n_repeat_words"] >= 0,
        "fast": F.octet_length(text) > 0,
    }
    fast, slow = estimate_rules(sample_df, predicates)
    assert (fast.name, fast.rejected_share) == (
        "fast",
        1.0,
    ) and slow.nanoseconds > 5 * fast.nanoseconds


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    rules = {
        "short": lambda m: m["n_words"] < 3,
        "fragile": lambda m: F.when(
            m["text"] == "too short", F.raise_error("evaluated")
        ).otherwise(False),
    }
    ordered_rules = order_rules(
        dict.fromkeys(rules, 1.0), {"short": {1}, "fragile": set()}, 2
    )
    monkeypatch.setattr(
        quality_rules, "estimate_rules", lambda sample_df, predicates: ordered_rules
    )
    evaluated_df = apply_rules(
        documents(spark, [(1, "too short"), (2, CLEAN_TEXT)]), rules
    )
    assert collect_sorted_rows(evaluated_df, "doc_id", "kept") == [
        (1, False),
        (2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).collect() == []
