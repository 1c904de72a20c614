import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error, repeat, sha2, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    generate_sentences,
    table,
    words,
)
from tests.support import format_rows as lines_of
from tillhouse.llm.quality_rules import (
    RuleProfile,
    check_rules,
    drop_rule_failures,
    passes_rules,
    profile_rules,
)


def reference_metrics(text):
    tokenize = re.compile(r"[^ \t-\r]+").findall
    tokens = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(21)
    texts = [
        "".join(rng.choices("aab#é  \n\t", k=rng.randint(0, 300))) for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", prose(rng, 4000), "so " * 100_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    results = check_rules(table(spark, rows), sample_rows=20).collect()
    for row, (doc_id, text) in zip(results, rows, strict=True):
        assert row[:6] == (doc_id, *reference_metrics(text or ""))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_rules_reject_violations_and_accept_boundary_values(spark):
    rng = random.Random(22)
    unique_words = [f"word{n}" for n in range(100)]
    passing = [
        prose(rng),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words) + "#" * 10,
    ]
    failing = [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:74] + unique_words[:25]),
        " ".join(unique_words) + "#" * 11,
        " ".join(word * 7 for word in words(rng, 60)),
        prose(rng) + "\nmenu" * 5,
        prose(rng).upper(),
        prose(rng, 2) + "".join(f" {n}" for n in range(100, 150)),
        "\n".join(generate_sentences(rng, 3) + ".." for _ in range(4)),
    ]
    documents = table(spark, enumerate(passing + failing))
    assert lines_of(check_rules(documents).filter("kept"), "doc_id") == [
        "0",
        "1",
        "2",
        "3",
    ]
    assert lines_of(drop_rule_failures(documents), "doc_id") == ["0", "1", "2", "3"]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    is_empty = col("text") == ""
    rules = {"fragile": when(is_empty, raise_error("tried")), "empty": is_empty}
    rules["fragile"] = rules["fragile"].cast("boolean")
    documents = table(spark, [(1, ""), (2, "x"), (3, None)]).repartition(1)
    assert lines_of(
        documents.filter(passes_rules(rules, ["empty", "fragile"])), "doc_id"
    ) == ["2", "3"]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    profile = RuleProfile(
        seconds={"idle": 1, "slow": 20, "covered": 2, "quick": 1, "rare": 1},
        failures={
            frozenset({"slow", "covered", "quick"}): 50,
            frozenset({"slow"}): 40,
            frozenset({"rare"}): 3,
            frozenset(): 900,
        },
    )
    assert profile.order() == ["quick", "rare", "slow", "idle", "covered"]


def test_profiling_orders_cheaper_equivalent_rule_first(spark):
    rng = random.Random(23)
    documents = table(spark, ((n, (prose if n % 2 else junk)(rng)) for n in range(200)))
    cheap_rule = col("text").contains("#")
    rules = {
        "costly": (sha2(repeat("text", 3000), 512) != "") & cheap_rule,
        "cheap": cheap_rule,
    }
    profile = profile_rules(documents, rules, sample_rows=120)
    assert profile.order() == ["cheap", "costly"]
    assert 0 < sum(profile.failures.values()) <= 120
