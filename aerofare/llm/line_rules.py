"""Quality rules for documents: repetition inside a text and lines that a whole host repeats.

Boilerplate is found across documents: lines are normalised and hashed, and a line that
more than a set share of a host's documents carry is removed. A document is rejected when
little is left of it, or when its own words repeat too much. Everything is expressed in
DataFrame functions; a text's words and lines are handled as arrays within its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.sources.tables import read_table
from aerofare.workspace import stored

#: A line is boilerplate in a host above both limits: documents, and hundredths of the host's documents.
MOST_DOCUMENTS, MOST_PERCENT = 10, 1
#: A document is depleted when less than this share of its characters is left, in hundredths.
LEAST_LEFT_PERCENT = 30
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 10, 20, 5

#: What separates words: space and the control characters 9 to 13.
_BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(_BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _BLANK_RUN))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at ``starts``, in ascending order."""
    step = F.lit(WINDOW_WORDS)
    sums = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda done, at: F.struct((done.words + F.least(step, at - done["last"])).alias("words"), at.alias("last")),
    )
    return sums.words


def _repeated_starts(windows: Column) -> Column:
    """Positions of the window hashes that occur more than once."""
    placed = F.array_sort(F.transform(windows, lambda x, k: F.struct(x.alias("x"), k.alias("k"))))
    return _given(placed, lambda p: F.array_sort(F.filter(
        F.transform(p, lambda own, k: F.when(
            F.get(p, k + 1).x.eqNullSafe(own.x) | F.get(p, k - 1).x.eqNullSafe(own.x), own.k)),
        lambda k: k.isNotNull(),
    )))


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), lambda k: F.xxhash64(F.slice(words, k, WINDOW_WORDS)))
    counted = _given(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(_repeated_starts(w))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(counted)


def _line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and the width of blanks."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.btrim(line, F.lit(_BLANKS))), r"\d", "0"), _BLANK_RUN, " "))


def _full_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")


def text_measures(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` and what its texts show by themselves."""
    text = F.coalesce("text", F.lit(""))
    counts = _given(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    repeats = _given(_full_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return documents.withColumn("_counts", counts).select(
        *documents.columns, "_counts.n_words",
        F.length(F.translate(text, _BLANKS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"), "_counts.n_repeat_words",
    )


def common_lines(documents: DataFrame, host: str) -> DataFrame:
    """(doc_id, common): each document's boilerplate lines.

    Copies count once: a document is told apart by the hash of its whole set of lines.
    """
    lines = _given(_full_lines(F.col("text")), lambda own: F.transform(own, _line_key))
    rows = documents.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), lines.alias("lines")).filter(F.size("lines") > 0)
    rows = rows.withColumn("content", F.xxhash64(F.array_sort(F.array_distinct("lines"))))
    rows = stored(documents.sparkSession, rows, "document-lines")
    placed = rows.select("doc_id", "host", "content", F.explode("lines").alias("line"))
    counts = placed.groupBy("host", "line").agg(F.count_distinct("content").alias("documents")).filter(F.col("documents") > MOST_DOCUMENTS)
    hosts = rows.groupBy("host").agg(F.count_distinct("content").alias("all"))
    common = counts.join(hosts, "host").filter(F.col("documents") * 100 > F.col("all") * MOST_PERCENT).select("host", "line")
    return placed.join(common, ["host", "line"]).groupBy("doc_id").agg(F.collect_set("line").alias("common"))


def apply_line_rules(documents: DataFrame, host: str = "source") -> DataFrame:
    """Judge and clean every document; its columns come back with the measures behind them.

    Needs ``doc_id``, ``text`` and the column named by ``host``. ``cleaned`` is the text
    without boilerplate lines, ``base_failed`` marks too few or too repetitive words,
    ``kept`` the documents that pass that and are not depleted. Null and empty texts fail
    for want of words; a null host is a host of its own; columns with the names of results
    are replaced. Rows that repeat an id share their boilerplate lines.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "left_share", "kept"]
    measured = text_measures(documents.drop(*measures))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumn("_size", F.greatest(F.length("text"), F.lit(1)))
    joined = measured.join(common_lines(documents, host), "doc_id", "left")
    cleaned = F.when(F.col("common").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _line_key(x))), "\n"))
    signs = [F.length(F.translate(c, "\n", "")) for c in ("text", "cleaned")]
    left = F.when(F.col("common").isNull(), 1.0).otherwise(1 - (signs[0] - signs[1]) / F.col("_size"))
    return joined.withColumn("cleaned", cleaned).withColumn("left_share", left).withColumn(
        "kept", ~F.col("base_failed") & (F.col("left_share") * 100 >= LEAST_LEFT_PERCENT)
    ).drop("common", "_size")


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules applied to ``documents``, whose source stands for the host."""
    judged = apply_line_rules(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left_share")
