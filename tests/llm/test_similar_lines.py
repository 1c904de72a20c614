import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, table, words
from tests.support import index_by_key, format_rows
from tillhouse.llm.similar_lines import dedupe_lines


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_removals(documents, max_edits, min_words):
    first_seen = {}
    removed = {doc_id: [] for doc_id in range(len(documents))}
    for doc_id, text in enumerate(documents):
        for line_no, line in enumerate(text.split("\n")):
            if not (tokens := tuple(line.lower().split())):
                continue
            near_matches = (
                location
                for seen_tokens, location in first_seen.items()
                if min(len(tokens), len(seen_tokens)) >= min_words
                and abs(len(tokens) - len(seen_tokens)) <= max_edits
                and edit_distance(tokens, seen_tokens) <= max_edits
            )
            if source := first_seen.get(tokens) or next(near_matches, None):
                removed[doc_id].append((line_no, *source))
            first_seen.setdefault(tokens, (doc_id, line_no))
    return removed


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 3), (2, 4)])
def test_near_duplicate_removal_matches_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    alphabet = ["a", "A", "b", "c", "d", "e"][: 2 + 2 * max_edits]
    lines = [" ".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(400)]
    documents = ["\n".join(lines[start : start + 8]) for start in range(0, 400, 8)]
    rows = index_by_key(
        dedupe_lines(table(spark, enumerate(documents)), max_edits, min_words), "doc_id"
    )
    for doc_id, removed in brute_force_removals(
        documents, max_edits, min_words
    ).items():
        row, removed_line_nos = rows[(doc_id,)], {line_no for line_no, *_ in removed}
        assert [tuple(removal.values()) for removal in row["removed"]] == removed
        retained_lines = [
            line
            for i, line in enumerate(documents[doc_id].split("\n"))
            if i not in removed_line_nos
        ]
        assert (row["text"], row["n_lines"]) == ("\n".join(retained_lines), 8)


def test_handles_skewed_template_long_lines_and_edge_cases(spark):
    long_line_words = words(random.Random(9), 20_000)
    rows = [(100 + n, f"Posted by user{n} on the board\nown{n}") for n in range(600)]
    rows += [
        (50, " ".join(long_line_words)),
        (51, " ".join(long_line_words[:7000] + long_line_words[7001:]) + "\n\nstays"),
    ]
    rows += [(60, "so " * 3000), (61, "so " * 3001), *enumerate(EDGE_CASE_TEXTS)]
    deduped = index_by_key(dedupe_lines(table(spark, rows)), "doc_id")
    expected = {doc_id: text or "" for doc_id, text in rows}
    expected |= {100 + n: f"own{n}" for n in range(1, 600)} | {51: "\nstays", 61: ""}
    assert {doc_id: row["text"] for (doc_id,), row in deduped.items()} == expected


def test_duplicate_rows_do_not_remove_each_other_and_null_ids_sort_first(spark):
    rows = [(1, "x\ny"), (1, "x\ny"), (1, "z\nw"), (None, "Y"), (2, "x\nz\nv")]
    deduped_df = dedupe_lines(table(spark, rows))
    assert format_rows(deduped_df, "doc_id", "text") == [
        "1 x",
        "1 x",
        "1 z\nw",
        "2 v",
        "None Y",
    ]


def test_removes_near_duplicate_lines_from_duplicate_rows(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e g\nrest")] * 2
    deduped_df = dedupe_lines(table(spark, rows))
    assert format_rows(deduped_df, "text") == [
        "a b c d e f",
        "a b c d e f",
        "rest",
        "rest",
    ]
