"""Removing lines that repeat an earlier one but for a few words, in built-in functions only.

Two lines are within ``k`` word edits only if deleting at most ``k`` words from each makes them
equal (Bocek and others, 2007). So a line emits the hash of each such variant, equal variants are
joined, and the edit distance of the pairs is verified.

Three things keep that linear, and none loses a match. Equal lines act as one. Only lines that share
one of ``k + 1`` segments with another line emit variants, since ``k`` edits leave a segment whole.
And of the lines that reach a variant by the same deletions only the earliest is offered as a
partner, since whatever matches one of them through that variant matches them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    equal_null,
    exists,
    explode,
    first,
    floor,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import texts_by_key
from tillhouse.llm.frames import bloom_filter_join, let, filter_duplicate_keys, store
from tillhouse.operators.joins import lookup, union_all


def dedupe_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Each row's ``doc_id``, ``text`` without its repeated lines, ``n_lines`` and ``removed``.

    Lines are compared as lists of lower-cased words, and ordered by ``doc_id``, nulls first, and
    line number. A line goes if an earlier one is equal to it, or if both have ``min_words`` and at
    most ``max_edits`` words need be added, dropped or replaced. Blank lines stay. ``removed`` lists
    each such ``line_no``, from 0, with the ``source_doc_id`` and ``source_line_no`` of its first
    copy or else its earliest match. Repeated rows get the same result and do not remove each other.
    """
    if not 0 < max_edits < min_words:
        raise ValueError("max_edits must be at least 1 and less than min_words")
    texts = texts_by_key(documents)
    lines = store(_fingerprints(texts, max_edits, min_words))
    distinct = store(
        lines.groupBy("digest").agg(
            F.min("line").alias("line"),
            F.count("*").alias("n"),
            first("probes").alias("probes"),
        )
    )
    originals = distinct.filter("n > 1").select("digest", col("line").alias("source"))
    copies = (
        lookup(lines, originals, ["digest"])
        .filter("source < line")
        .select("line", "source")
    )
    matches = _earliest_matches(store(_candidate_lines(texts, distinct)), max_edits)

    removal = struct(
        "line.line_no",
        col("source.doc.doc_id").alias("source_doc_id"),
        col("source.line_no").alias("source_line_no"),
    )
    by_document = union_all(copies, matches).groupBy("line.doc")
    removals = store(by_document.agg(sort_array(collect_set(removal)).alias("removed")))
    return _remove_lines(texts.join(removals, "doc", "left"))


def within_edit_distance(one: Column, other: Column, edits: int) -> Column:
    """Whether ``edits`` insertions, deletions or replacements turn one array into the other."""
    if edits == 0:
        return one == other

    def after_an_edit(at: Column) -> Column:
        rests = [
            struct(
                F.slice(one, at + skip_one, size(one)).alias("one"),
                F.slice(other, at + skip_other, size(other)).alias("other"),
            )
            for skip_one, skip_other in ((1, 1), (1, 0), (0, 1))
        ]
        return exists(
            array(*rests),
            lambda rest: within_edit_distance(rest.one, rest.other, edits - 1),
        )

    first_difference = array_position(zip_with(one, other, equal_null), False)
    return let(
        first_difference, lambda at: when(at == 0, True).otherwise(after_an_edit(at))
    )


def _normalised_content() -> Column:
    """The ``content`` in lower case with single spaces, which most lines have already."""
    content = col("content")
    irregular = content.contains("  ") | content.rlike(r"[\t-\r]")
    spaced = when(irregular, regexp_replace(content, r"\s+", " ")).otherwise(content)
    return lower(trim(spaced))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """The ``content`` of each ``line`` that has a word."""
    lines = texts.select(
        "doc", posexplode(F.split("text", "\n")).alias("line_no", "content")
    )
    place = struct("doc", "line_no").alias("line")
    return lines.filter(col("content").rlike(r"\S")).select(place, "content")


def _fingerprints(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Each ``line`` with its ``digest`` and the ``probes`` of its segments."""
    content = col("content")
    n_words = col("n_words")
    spaces = octet_length(content) - octet_length(replace(content, lit(" ")))
    lines = (
        _explode_lines(texts)
        .withColumn("content", _normalised_content())
        .withColumn("n_words", spaces + 1)
    )
    probes = _probe_hashes(content, n_words, max_edits, min_words)
    return lines.select(
        "line",
        substring(unhex(sha2(content, 256)), 1, 16).alias("digest"),
        when(n_words >= min_words, probes).alias("probes"),
    )


def _probe_hashes(
    content: Column, n_words: Column, max_edits: int, min_words: int
) -> Column:
    """Hashes of a line's own segments, and of the stretches where a shorter match's could lie.

    Some whole segment has as many edits before it as segments, at most, and likewise after it,
    which bounds how far it can have moved (Li and others, 2011).
    """
    segments, probes = max_edits + 1, []
    for shorter in range(segments):
        length = n_words - shorter
        for segment in range(segments):
            start, end = (
                floor(length * cut / segments) for cut in (segment, segment + 1)
            )
            behind = max_edits - segment
            for shift in range(
                max(-segment, shorter - behind), min(segment, shorter + behind) + 1
            ):
                stretch = _outer_words(_outer_words(content, end + shift), start - end)
                probe = xxhash64(length, lit(segment), stretch)
                probes.append(when(length >= min_words, probe))
    return array_except(array(*probes), array(lit(None)))


def _outer_words(content: Column, count: Column) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return call_function("substring_index", content, lit(" "), count.cast("int"))


def _candidate_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``words`` of each distinct ``line`` that shares a probe with another."""
    probed = filter_duplicate_keys(
        distinct.select("line", explode("probes").alias("probe")), "probe"
    )
    found = bloom_filter_join(
        _explode_lines(texts), store(probed.select("line").distinct()), "line"
    )
    return found.distinct().select(
        "line", F.split(_normalised_content(), " ").alias("words")
    )


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """For each way to delete up to ``max_edits`` words, hashes of the ``variant`` and the ``way``.

    A variant's hash is the XOR of its words' hashes at their places, so the last deletion needs
    only running totals, and a long line is never copied once per word. Deleting the place after the
    last word stands for deleting nothing.
    """
    gap, word = col("gap"), col("word")
    rows = lines.select("line", "words", xxhash64(size("words")).alias("way"))
    rows = rows.withColumn("gap", lit(0))
    for _ in range(max_edits - 1):
        rows = rows.withColumn("gap", explode(sequence(gap, size("words"))))
        rest = F.filter("words", lambda _, at: at != gap)
        rows = rows.withColumns({"words": rest, "way": xxhash64("way", gap)})

    def hashed(at: Column) -> Column:
        return when(word != "", xxhash64(word, at)).otherwise(0)

    ended = posexplode(array_append("words", "")).alias("at", "word")
    in_place = hashed(col("at"))
    moved_up = hashed(col("at") - 1)
    words = rows.select("line", "way", gap, ended).select(
        "line", "way", gap, "at", in_place.alias("in_place"), moved_up.alias("moved_up")
    )
    along = Window.partitionBy("line", "way").orderBy("at")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = bit_xor("in_place").over(so_far).bitwiseXOR(col("in_place"))
    after = bit_xor("moved_up").over(whole).bitwiseXOR(bit_xor("moved_up").over(so_far))
    variants = words.withColumn("variant", before.bitwiseXOR(after)).filter(
        col("at") >= gap
    )
    return variants.select("line", "variant", xxhash64("way", "at").alias("way"))


def _earliest_matches(lines: DataFrame, max_edits: int) -> DataFrame:
    """Each ``line`` within ``max_edits`` of an earlier one, with the earliest such ``source``."""
    variants = store(
        filter_duplicate_keys(store(_deletion_variants(lines, max_edits)), "variant")
    )
    earliest = variants.groupBy("variant", "way").agg(F.min("line").alias("source"))
    partners = earliest.select("variant", "source").distinct()
    joined = lookup(
        variants.select("line", "variant").distinct(), partners, ["variant"]
    )
    pairs = joined.filter("source < line").select("line", "source").distinct()
    worded = pairs.join(lines, "line").join(
        lines.toDF("source", "source_words"), "source"
    )
    verified = worded.filter(
        within_edit_distance(col("words"), col("source_words"), max_edits)
    )
    return verified.groupBy("line").agg(F.min("source").alias("source"))


def _remove_lines(texts: DataFrame) -> DataFrame:
    lines = col("lines")
    split = texts.select(
        "doc.doc_id",
        F.split("text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    staying = array_except(sequence(lit(0), size(lines) - 1), "removed.line_no")
    return split.select(
        "doc_id",
        array_join(transform(staying, lambda no: lines[no]), "\n").alias("text"),
        size(lines).cast("long").alias("n_lines"),
        "removed",
    )
