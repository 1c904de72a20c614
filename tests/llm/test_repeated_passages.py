import random

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, words
from tests.support import index_by_key, format_rows
from tillhouse.llm.repeated_passages import dedupe_passages, strip_repeated_passages


def numbered(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


def dedupe_and_verify(spark, documents):
    """Deduplicate passages and return the output rows keyed by ``doc_id``.

    Asserts that each output text equals the input text minus its removed spans.
    """
    rows = index_by_key(dedupe_passages(table(spark, documents.items())), "doc_id")
    for (doc_id,), row in rows.items():
        text = documents[doc_id] or ""
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text
    assert len(rows) == len(documents)
    return {doc_id: row for (doc_id,), row in rows.items()}


def test_removes_long_duplicate_lines_after_first_occurrence(spark):
    long_line = numbered("wörd", 20)
    short_line = numbered("short", 19)
    documents = {
        3: f"👩 opening\n{long_line}\n{short_line}",
        5: f"before\n{long_line.upper().replace(' ', '  ')}\nafter\n{short_line}",
        7: f"{numbered('own', 25)}\n{numbered('own', 25)}\nend",
    }
    rows = dedupe_and_verify(spark, documents)
    assert rows[3]["text"] == documents[3]
    assert rows[5]["text"] == f"before\nafter\n{short_line}"
    assert [tuple(span.values())[2:] for span in rows[5]["removed"]] == [
        (3, len("👩 opening\n"))
    ]
    assert rows[7]["text"] == f"{numbered('own', 25)}\nend"


def test_removes_only_duplicate_passages_within_and_across_lines(spark):
    rng = random.Random(10)
    documents = {}
    contexts = {}
    for n in range(90):
        passage = numbered(f"p{n % 30}_", 50 + n % 30).replace(" ", "\n", n % 4)
        contexts[n] = [" ".join(words(rng, 30)) + f" a{n}", f"z{n} " + prose(rng, 2)]
        documents[n] = f" {passage} ".join(contexts[n])
    documents |= {
        100 + n: f"b{n} {numbered('under', 39)} c{n} {prose(rng)}" for n in range(5)
    }
    for doc_id, row in dedupe_and_verify(spark, documents).items():
        if doc_id < 30 or doc_id >= 100:
            assert row["removed"] == []
        else:
            prefix, suffix = contexts[doc_id]
            assert row["text"] == f"{prefix} {suffix}"
            (span,) = row["removed"]
            source = documents[span["source_doc_id"]][span["source_start"] :]
            assert span["source_doc_id"] < doc_id
            assert (
                source.split()[:40] == documents[doc_id][span["start"] :].split()[:40]
            )


def brute_force_retained_words(documents, width):
    """Return each document's words not covered by a previously seen n-gram of ``width`` words."""
    seen, retained = set(), {}
    for doc_id, text in sorted(documents.items()):
        tokens, repeated_positions = text.split(), set()
        for start in range(len(tokens) - width + 1):
            ngram = " ".join(tokens[start : start + width]).lower()
            if ngram in seen:
                repeated_positions.update(range(start, start + width))
            seen.add(ngram)
        retained[doc_id] = [
            word for i, word in enumerate(tokens) if i not in repeated_positions
        ]
    return retained


def test_removes_entire_excerpts_ignoring_case_and_whitespace(spark):
    rng = random.Random(12)
    original = numbered("wörd", 2000).split()
    documents = {0: " ".join(original)}
    for n in range(1, 60):
        tokens = []
        for start in rng.sample(range(1900), 3):
            excerpt = original[start : start + rng.randint(50, 100)]
            tokens += [*words(rng, rng.randint(0, 3)), *map(str.upper, excerpt)]
        separators = rng.choices(
            [" ", "  ", "\t", "\n", "\x1c", "\u3000"], k=len(tokens)
        )
        documents[n] = "".join(
            word + separator for word, separator in zip(tokens, separators)
        )
    rows = dedupe_and_verify(spark, documents)
    retained = {doc_id: row["text"].split() for doc_id, row in rows.items()}
    assert retained == brute_force_retained_words(documents, 50)
    for doc_id, row in rows.items():
        for span in row["removed"]:
            source = documents[span["source_doc_id"]][span["source_start"] :]
            duplicate = documents[doc_id][span["start"] :]
            assert source.lower().split()[:40] == duplicate.lower().split()[:40]


def test_removing_duplicate_line_preserves_adjacent_words(spark):
    line = numbered("same", 25)
    documents = {n: f"{numbered(f'a{n}_', 30)} end\n{line}\nThe z{n}" for n in range(2)}
    assert dedupe_and_verify(spark, documents)[1]["text"] == documents[1].replace(
        f"{line}\n", ""
    )


def test_handles_high_frequency_passage_self_repetition_and_edge_cases(spark):
    long_text = prose(random.Random(11), 3000)
    documents = {100 + n: f"own{n}\n{numbered('hot', 60)}" for n in range(500)}
    documents |= {
        50: long_text,
        51: f"{long_text}\nmore",
        60: "so " * 5000,
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    expected = {doc_id: text or "" for doc_id, text in documents.items()}
    expected |= {100 + n: f"own{n}\n" for n in range(1, 500)} | {
        51: "more",
        60: "so " * 40,
    }
    assert {
        n: row["text"] for n, row in dedupe_and_verify(spark, documents).items()
    } == expected


def test_strip_drops_only_emptied_rows_and_preserves_duplicate_rows(spark):
    text_a = numbered("a", 30)
    text_b = numbered("b", 30)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a}\n"),
        (None, text_b),
        (0, f"{text_b}\nx"),
    ]
    rows += [(3, None), (4, "")]
    deduped_df = strip_repeated_passages(table(spark, rows))
    assert format_rows(deduped_df) == [
        "0 x",
        f"1 {text_a}",
        f"1 {text_a}",
        "3 None",
        "4 ",
        f"None {text_b}",
    ]
