"""Detect benchmark contamination with a prefix-filtered set join, using only built-in Spark functions.

Each window of benchmark words is a set of shingles, and a document can contain the window only if
it contains all of them. With shingles ordered by ascending corpus frequency, the required prefix
is just the rarest shingle, which serves as the join key between documents and windows. Its offset
in the window determines where a candidate match starts and ends. Candidates within the document's
bounds are then verified word for word.

The corpus is scanned once to count and once to probe; only candidates are shuffled.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from curbline.llm.corpus import Corpus, text_or_empty
from curbline.operators.skew import salted_join
from curbline.schemas import require_columns
from curbline.workspace import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least 1 in N of its words is part of a benchmark match.
CONTAMINATION_DENOMINATOR = 20
# Shingle hashes are bucketed into this many slots, which caps the row count of every broadcast.
FILTER_SLOTS = 2**24

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def tokenize_words(column: str = "text") -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A to Z."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        text_or_empty(column), ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    # Splitting on a single literal character bypasses the regex engine.
    return array_remove(split(normalized, " "), "")


def _shingle_hash_at(position: Column, width: Column) -> Column:
    """Hash ``width`` consecutive elements of ``words``, starting at ``position``."""
    words = [
        when(width > offset, get("words", position + offset))
        for offset in range(SHINGLE_WORDS)
    ]
    return xxhash64(width, *words)


def _filter_slot() -> Column:
    return pmod("shingle", lit(FILTER_SLOTS)).alias("slot")


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's ``words``, source ``item_ids`` and shingle ``width``."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), tokenize_words().alias("all")
    )
    starts = sequence(lit(1), greatest(F.size("all") - window_words + 1, lit(1)))
    window_starts_df = items_df.where(F.size("all") > 0).withColumn(
        "start", explode(starts)
    )
    return (
        window_starts_df.groupBy(F.slice("all", "start", window_words).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least(F.size("words"), lit(SHINGLE_WORDS)))
    )


def _extract_candidate_shingles(
    texts_df: DataFrame, widths: Sequence[int], slots_df: DataFrame
) -> DataFrame:
    """Return document shingles that hash to a slot in ``slots_df``, with ``words`` and ``place``."""
    tokenized_df = texts_df.select("doc_no", tokenize_words().alias("words"))
    by_width_df = tokenized_df.withColumn(
        "width", explode(lit(list(widths)).cast("array<int>"))
    )
    # A non-outer explode would make Spark tokenize each text again to check for an empty array.
    exploded_df = by_width_df.select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    shingles_df = exploded_df.withColumn(
        "shingle", _shingle_hash_at(col("place"), col("width"))
    )
    return shingles_df.select("*", _filter_slot()).join(broadcast(slots_df), "slot")


def _select_rarest_shingles(
    windows_df: DataFrame, texts_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest ``shingle``, with its ``offset`` and corpus count ``n_rows``."""
    offsets = explode(sequence(lit(0), F.size("words") - col("width")))
    window_shingles_df = windows_df.withColumn("offset", offsets).withColumn(
        "shingle", _shingle_hash_at(col("offset"), col("width"))
    )
    candidates_df = _extract_candidate_shingles(
        texts_df, widths, window_shingles_df.select(_filter_slot()).distinct()
    )
    counts_df = candidates_df.groupBy("shingle").agg(count("*").alias("n_rows"))
    frequency_key = struct(
        coalesce("n_rows", lit(0)).alias("n_rows"), "shingle", "offset"
    )
    return (
        window_shingles_df.join(counts_df.hint("merge"), "shingle", "left")
        .groupBy("words", "item_ids")
        .agg(F.min(frequency_key).alias("rarest"))
        .select(col("words").alias("window"), "item_ids", "rarest.*")
        .where(col("n_rows") > 0)
    )


def _find_occurrences(
    texts_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> DataFrame:
    """Find every occurrence of a benchmark window in a document, as a ``[start, end)`` word range."""
    windows_df = materialize(_build_benchmark_windows(benchmark_df, window_words))
    widths = sorted(windows_df.agg(collect_set("width")).first()[0])
    prefixes_df = materialize(_select_rarest_shingles(windows_df, texts_df, widths))

    context_start = greatest(col("place") - window_words + 1, lit(0))
    probes_df = _extract_candidate_shingles(
        texts_df, widths, prefixes_df.select(_filter_slot()).distinct()
    ).select(
        "doc_no",
        "shingle",
        "place",
        F.size("words").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )
    counts_df = prefixes_df.select("shingle", "n_rows").distinct()
    start = col("place") - col("offset")
    size = F.size("window")
    is_within_bounds = (start >= 0) & (start + size <= col("n_words"))
    candidate_words = when(
        is_within_bounds, F.slice("context", start - context_start + 1, size)
    )
    return (
        salted_join(
            probes_df, prefixes_df.hint("merge"), ["shingle"], key_counts=counts_df
        )
        .where(candidate_words == col("window"))
        .select(
            "doc_no",
            "n_words",
            start.alias("start"),
            (start + size).alias("end"),
            "item_ids",
        )
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_added = end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), (acc["n"] + n_added).alias("n"))

    initial_state = struct(lit(0).alias("end"), lit(0).cast("long").alias("n"))
    return aggregate(spans, initial_state, merge_span)["n"]


def _compute_contamination(
    corpus: Corpus,
    benchmark_df: DataFrame,
    window_words: int,
    threshold_denominator: int,
) -> DataFrame:
    require_columns(benchmark_df, "item_id", "text")
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}")
    return (
        _find_occurrences(corpus.texts, benchmark_df, window_words)
        .groupBy("doc_no", "n_words")
        .agg(
            _count_covered_positions(
                sort_array(collect_list(struct("start", "end")))
            ).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn(
            "contaminated", threshold_denominator * col("n_hit") >= col("n_words")
        )
        .drop("n_words")
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Adds ``n_words``; ``n_hit``, the number of words covered by matching windows; the ``item_ids``
    of those windows, sorted as strings; and ``contaminated``, which is true if at least 1 in
    ``threshold_denominator`` words is covered.

    Null and empty texts have no words and never match. Items with a null ID still match but are
    not listed. Duplicate items count once, and duplicate documents each get the same result.
    Existing columns with these four names are replaced. An empty benchmark flags no documents.
    """
    corpus = Corpus(docs_df)
    n_words = F.size(tokenize_words()).cast("long")
    word_counts_df = corpus.texts.select("doc_no", n_words.alias("n_words"))
    matches_df = _compute_contamination(
        corpus, benchmark_df, window_words, threshold_denominator
    )
    joined_df = word_counts_df.join(matches_df.hint("merge"), "doc_no", "left")
    results_df = joined_df.withColumn("item_ids", coalesce("item_ids", array()))
    return corpus.with_results(results_df.fillna({"n_hit": 0, "contaminated": False}))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the remaining rows unchanged."""
    corpus = Corpus(docs_df)
    return corpus.without(
        _compute_contamination(
            corpus, benchmark_df, window_words, threshold_denominator
        ).where("contaminated")
    )
