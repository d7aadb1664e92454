"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A *window* is a run of ``min_run`` lines, or a shorter run with at least ``min_words`` words, such as a
single-line paragraph. The minimum line hash of each window is a fingerprint, so identical windows always
share one. Positions are joined on their fingerprints, and each match is extended backwards and forwards over
the neighbouring lines. Longer runs are covered by chains of overlapping matches.

Each position is compared with an aggregate of all occurrences rather than pairwise, so a line that appears
in a third of the documents costs no more per row than a rare one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import let
from shelfline.llm.corpus import DOC_KEY, select_with_doc_key, row_struct
from shelfline.operators.joins import lookup_join, force_shuffle_join
from shelfline.sources.scratch import materialize, release

MIN_RUN = 3
MIN_WORDS = 50
_BLANKS = " \t\r"


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANKS))


def _index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _argmin_hash(window: Column) -> Column:
    """Return the zero-based index of the first occurrence of a window's minimum hash."""
    return F.array_position(window.hash, F.array_min(window.hash)).cast("int") - 1


def _meets_min_length(run: Column, min_run: int, min_words: int) -> Column:
    """Check whether a run meets the line or word minimum. Return null if it extends outside the text."""
    word_count = F.aggregate(run, F.lit(0), lambda acc, line: acc + line.words)
    return word_count >= F.when(F.size(run) < min_run, min_words).otherwise(0)


def winnow(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each document's ``fingerprint`` values with their ``position`` among its non-blank lines.

    ``around`` holds the ``hash`` and word count (``words``) of that line and ``min_run - 1`` lines on either side,
    padded with nulls outside the text.
    """
    context_size = min_run - 1
    padding = F.array_repeat(
        F.lit(None).cast("struct<hash:bigint,words:int>"), context_size
    )

    def summarize_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.regexp_count(line, F.lit(f"[^{_BLANKS}]+")).alias("words"),
        )

    def select_fingerprints(padded: Column) -> Column:
        def get_min_hash_positions(start: Column) -> Column:
            runs = F.transform(
                _index_range(F.lit(min_run)),
                lambda offset: F.slice(padded, start + min_run, offset + 1),
            )
            windows = F.filter(
                runs, lambda run: _meets_min_length(run, min_run, min_words)
            )
            return F.transform(windows, lambda window: start + _argmin_hash(window))

        return F.transform(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        _index_range(F.size(padded) - 2 * context_size),
                        get_min_hash_positions,
                    )
                )
            ),
            lambda position: F.struct(
                position.alias("position"),
                F.get(padded, position + context_size).hash.alias("fingerprint"),
                F.slice(padded, position + 1, min_run + context_size).alias("around"),
            ),
        )

    lines = F.transform(
        F.array_remove(F.transform(F.split("text", "\n"), _trim_line), ""),
        summarize_line,
    )
    return select_with_doc_key(docs, "text").select(
        *DOC_KEY, F.inline(let(F.concat(padding, lines, padding), select_fingerprints))
    )


def _extend_matches(
    fingerprints_df: DataFrame, min_run: int, min_words: int
) -> DataFrame:
    """Extend each duplicated fingerprint in both directions to the ``run`` of every window that selected it."""
    duplicate_keys_df = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1")
    )
    lookback, window = F.col("back"), F.col("window")
    location = F.struct(
        *DOC_KEY, (F.col("position") - lookback).alias("start"), "length"
    )
    return (
        lookup_join(fingerprints_df, duplicate_keys_df, ["fingerprint"], "left_semi")
        .withColumn("back", F.explode(_index_range(F.lit(min_run))))
        .withColumn("length", F.explode(F.sequence(lookback + 1, F.lit(min_run))))
        .withColumn("window", F.slice("around", min_run - lookback, "length"))
        .filter(
            _meets_min_length(window, min_run, min_words)
            & (_argmin_hash(window) == lookback)
        )
        .select(window.hash.alias("run"), location.alias("at"))
    )


def _find_duplicate_runs(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return ``repeats`` per affected document: the ``start`` and ``length`` of windows that also occur earlier."""
    fingerprints_df = materialize(winnow(docs, min_run, min_words))
    runs_df = materialize(_extend_matches(fingerprints_df, min_run, min_words))
    release(fingerprints_df)
    earliest_df = runs_df.groupBy("run").agg(F.min("at").alias("earliest"))
    duplicates_df = (
        lookup_join(runs_df, earliest_df, ["run"])
        .filter(F.col("at") > F.col("earliest"))
        .select("at.*")
    )
    return duplicates_df.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("repeats")
    )


def _remove_duplicate_runs(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return each ``row`` of ``docs`` with its text deduplicated, plus the indices of its ``removed_lines``."""
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    lines = F.col("lines")
    line_indices = _index_range(F.size("lines"))

    def get_duplicate_indices(nonblank_indices: Column) -> Column:
        def expand_run(run: Column) -> Column:
            return F.sequence(
                F.get(nonblank_indices, run.start),
                F.get(nonblank_indices, run.start + run.length - 1),
            )

        return F.sort_array(
            F.array_distinct(F.flatten(F.transform("repeats", expand_run)))
        )

    has_duplicates = F.isnotnull("repeats")
    removed_indices = let(
        F.filter(line_indices, lambda i: _trim_line(F.get(lines, i)) != ""),
        get_duplicate_indices,
    )
    deduped_text = F.array_join(
        F.transform(
            F.array_except(line_indices, "removed_lines"), lambda i: F.get(lines, i)
        ),
        "\n",
    )
    return (
        select_with_doc_key(docs, row_struct())
        .join(
            force_shuffle_join(_find_duplicate_runs(docs, min_run, min_words)),
            DOC_KEY,
            "left",
        )
        .withColumn("lines", F.when(has_duplicates, F.split("row.text", "\n")))
        .withColumn(
            "removed_lines",
            F.when(has_duplicates, removed_indices).otherwise(F.array()),
        )
        .withColumn(
            "row",
            F.col("row").withField(
                "text",
                F.when(has_duplicates, deduped_text).otherwise(F.col("row.text")),
            ),
        )
    )


def find_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the zero-based ``removed_lines`` per input row.

    A line is removed if it belongs to a run of at least ``min_run`` lines or ``min_words`` words that also starts
    earlier in the same document or in an earlier one (see ``corpus.select_with_doc_key`` for ordering and for null
    and duplicate ids). This removes copied paragraphs but keeps common greetings. Runs may overlap and are detected
    on the original input. Lines are trimmed and compared by 64-bit hash. Blank lines are ignored for matching,
    but are removed if they fall inside a removed window. A null text stays null, and a text with all its lines
    removed becomes empty. An empty input gives an empty result.
    """
    return _remove_duplicate_runs(
        docs.select("doc_id", "text"), min_run, min_words
    ).select("row.*", "removed_lines")


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate texts as in ``find_repeated_lines``, preserving all rows and columns of ``docs``."""
    return _remove_duplicate_runs(docs, min_run, min_words).select("row.*")
