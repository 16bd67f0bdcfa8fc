"""Remove lines that lie within a few edits of an earlier line, by a join of deletion neighbourhoods.

Only built-in functions are used. A *variant* is a line with a hole: at one place, a character or nothing is
deleted. Two lines are within one edit exactly if they share a variant, and within n edits if they share one with n
holes. So all lines that share a variant are close to its earliest line, and no other pair has to be formed.

A line has two variants per character, which are too many to shuffle. The hole therefore starts as half the line
and is narrowed, first to a block and then to a character, only where another line agrees on all that lies
outside it. Every variant that two lines share is reached.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.llm.corpus import WORD_PATTERN, evaluate_once, deduplicate_by_id
from clicktable.llm.shuffles import join_groups, checkpoint_and_release_shuffles


def remove_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """``docs`` without the lines that are at most ``max_edits`` character edits away from an earlier line.

    Lines end at ``\\n`` and are ordered by ``doc_id``, then place. An earlier line counts even if it goes itself.
    Lines without a word stay, a null text stays null, and a document that loses all lines has an empty text. Ids
    follow ``one_row_per_id``, other columns pass through whatever their names, and an empty table stays empty.

    One edit costs a few keys for each line of any length. Each further edit multiplies that by twice the line's
    length, which suits short lines only.
    """
    if max_edits < 1:
        raise ValueError("the edit bound must be at least 1")
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    texts = rows.select("doc_id", F.split("row.text", "\n").alias("lines"))
    firsts = checkpoint_and_release_shuffles(_find_first_occurrences(texts, max_edits))
    kept = firsts.select("place").join(
        _find_near_duplicate_lines(texts, firsts, max_edits), "place", "left_anti"
    )
    numbers = (
        kept.select("place.*")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("line_no")).alias("kept"))
    )

    def kept_lines(lines: Column) -> Column:
        blank = F.array_compact(
            F.transform(
                lines, lambda line, line_no: F.when(~line.rlike(WORD_PATTERN), line_no)
            )
        )
        staying = F.sort_array(F.concat(blank, F.coalesce("kept", F.array())))
        return F.array_join(F.transform(staying, lambda line_no: lines[line_no]), "\n")

    text = evaluate_once(F.split("row.text", "\n"), kept_lines)
    rebuilt = F.array(F.col("row").withField("text", text))
    return rows.join(checkpoint_and_release_shuffles(numbers), "doc_id", "left").select(
        F.inline(rebuilt)
    )


def _find_first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """The earliest ``place`` of each distinct line, with the ``keys`` of its widest variants in place of its text."""
    lines = texts.select("doc_id", F.posexplode_outer("lines").alias("line_no", "line"))
    keys = F.array_distinct(
        _build_coarse_variants(F.col("line"), max_edits, lambda variant: variant["key"])
    )
    hashed = lines.filter(F.col("line").rlike(WORD_PATTERN)).select(
        F.unhex(F.sha2("line", 256)).alias("digest"),
        F.struct("doc_id", "line_no").alias("place"),
        keys.alias("keys"),
    )
    return (
        hashed.groupBy("digest")
        .agg(F.min("place").alias("place"), F.first("keys").alias("keys"))
        .drop("digest")
    )


def _find_near_duplicate_lines(
    texts: DataFrame, firsts: DataFrame, max_edits: int
) -> DataFrame:
    """The ``place`` of each distinct line that an earlier, different line is close to."""
    wide = _filter_shared_variants(
        firsts.select("place", F.explode("keys").alias("key"))
    )
    suspects = checkpoint_and_release_shuffles(
        _with_line_text(
            wide.groupBy("place").agg(F.collect_list("key").alias("keys")), texts
        )
    )
    shared = F.filter(
        _build_coarse_variants(F.col("line"), max_edits),
        lambda one: F.array_contains("keys", one["key"]),
    )
    halves = suspects.select("place", F.inline(shared))
    blocks = _filter_shared_variants(
        _refine_variants(halves, lambda width: F.ceil(F.sqrt(width)).cast("int"))
    )
    variants = _filter_shared_variants(
        _refine_variants(
            checkpoint_and_release_shuffles(blocks), lambda width: F.lit(1)
        ),
        F.min("place").alias("earliest"),
    )
    pairs = (
        variants.filter("place != earliest")
        .groupBy("place", "earliest")
        .agg(F.max("after").alias("after"))
    )
    pairs = checkpoint_and_release_shuffles(pairs.join(suspects.drop("keys"), "place"))
    earlier = suspects.select(
        F.col("place").alias("earliest"), F.col("line").alias("earlier_line")
    )
    earlier = checkpoint_and_release_shuffles(
        earlier.join(pairs.groupBy("earliest").count(), "earliest")
    )
    return (
        join_groups(pairs, earlier, "earliest", "count", ["place"])
        .filter(_is_within_edit_distance(max_edits))
        .select("place")
    )


def _with_line_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` at each ``place``, splitting each document once."""
    wanted = lines.groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )

    def look_up(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda one: one.withField("line", all_lines[one["place"]["line_no"]]),
        )

    return texts.join(checkpoint_and_release_shuffles(wanted), "doc_id").select(
        F.inline(evaluate_once(F.col("lines"), look_up))
    )


def _filter_shared_variants(variants: DataFrame, *summaries: Column) -> DataFrame:
    """The variants whose ``key`` occurs more than once, with ``summaries`` over its occurrences."""
    keys = checkpoint_and_release_shuffles(
        variants.groupBy("key")
        .agg(F.count("*").alias("count"), *summaries)
        .filter("count > 1")
    )
    return join_groups(variants, keys, "key", "count", ["place"]).drop("count")


def _refine_variants(
    variants: DataFrame, step: Callable[[Column], Column]
) -> DataFrame:
    key, hole, width, after = map(F.col, ("key", "hole", "width", "after"))
    return variants.select(
        "place", F.inline(_build_refined_variants(key, hole, width, after, step(width)))
    )


def _identity(variant: Column) -> Column:
    return variant


def _build_refined_variants(
    key: Column,
    hole: Column,
    width: Column,
    after: Column,
    step: Column,
    part: Callable = _identity,
) -> Column:
    """Cut a hole into holes of ``step`` characters, each leaving the rest of it in place; give ``part`` of each.

    ``key`` is a hash of all outside the hole, and ``after`` counts the characters behind it. ``hole`` is the deleted
    text: ``width`` characters, or one fewer if the line stands for the shorter of a pair.
    """

    def variant(start: Column) -> Column:
        behind = F.greatest(width - start - step, F.lit(0))
        return F.struct(
            F.xxhash64(
                key, width, start, F.left(hole, start), F.right(hole, behind)
            ).alias("key"),
            F.substring(hole, start + 1, F.length(hole) - start - behind).alias("hole"),
            F.least(step, width - start).alias("width"),
            (after + behind).alias("after"),
        )

    return F.transform(
        F.sequence(F.lit(0), width - 1, step), lambda start: part(variant(start))
    )


def _build_coarse_variants(
    text: Column, holes: int, part: Callable = _identity, key: Column | int = 0
) -> Column:
    """The variants with so many holes, of which the last is still half as wide as the text that it may lie in."""
    key, size = F.lit(key), F.length(text)

    def halves(width: Column) -> Column:
        return _build_refined_variants(
            key, text, width, F.lit(0), F.shiftright(width + 1, 1), part
        )

    def with_hole_at(start: Column) -> Column:
        rests = F.array(F.substr(text, start + 1), F.substr(text, start + 2))
        ahead = F.xxhash64(key, F.left(text, start))
        return F.flatten(
            F.transform(
                rests, lambda rest: _build_coarse_variants(rest, holes - 1, part, ahead)
            )
        )

    if holes == 1:
        return F.flatten(
            F.transform(F.array(F.greatest(size, F.lit(1)), size + 1), halves)
        )
    return F.flatten(F.transform(F.sequence(F.lit(0), size), with_hole_at))


def _is_within_edit_distance(max_edits: int) -> Column:
    """Verify the edit distance on the texts. Their ends are compared apart, which keeps long lines cheap."""
    lines = (F.col("line"), F.col("earlier_line"))
    after = F.col("after")
    ahead = (
        F.greatest(*map(F.length, lines)) - after - 1 if max_edits == 1 else F.lit(0)
    )
    ends, other_ends = (
        F.struct(F.left(line, ahead), F.right(line, after)) for line in lines
    )
    middles = (
        F.substring(line, ahead + 1, F.length(line) - ahead - after) for line in lines
    )
    return (ends == other_ends) & (F.levenshtein(*middles, max_edits) >= 0)
