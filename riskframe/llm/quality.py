"""Quality rules whose cut-offs adapt to each language and source. Only built-in functions are used.

What is normal differs: German words are long, and a forum has more symbols than a newspaper. So a
document is rejected when one of its signals lies far outside the bulk of its own group, not beyond
a fixed value. The fences are drawn around quantiles rather than at them, so a clean group loses
nothing.

The quantiles come from logarithmic histograms (Masson, Rim and Lee, "DDSketch", VLDB 2019). These
have a fixed relative error and merge by adding counts, so a sketch is an ordinary aggregate, comes
out the same in any order, and can be stored and merged with that of the next crawl.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.corpus import (
    ROW_KEY,
    WHITESPACE,
    select_keyed_texts,
    text_or_empty,
    drop_rows_by_key,
    split_words,
)
from riskframe.operators.joins import salted_join
from riskframe.sources.scratch import materialize

GROUP = ["lang", "source"]

# The fixed rules that every document must pass before its group is consulted.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

SYMBOLS = "[#*$%&|<>]"

# Neighbouring buckets of a sketch differ by 2%.
_BUCKET_WIDTH = 0.02

# The signals of a text this short vary about twice as much as those of a long one.
_NOISY_WORDS = 15


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two counts of :func:`measure`, on a logarithmic scale.

    ``floor`` is added to the ratio first, so that values well below it all count as none. However
    uniform a group is, a document within ``tolerance`` times its median is never rejected.
    """

    name: str
    count: str
    per: str
    floor: float
    tolerance: float
    two_sided: bool = False

    def level(self) -> Column:
        """The signal of each measured document."""
        return F.log(F.try_divide(self.count, self.per) + self.floor)


QUALITY_SIGNALS = (
    QualitySignal("symbols", "n_symbols", "word_chars", floor=0.02, tolerance=2.0),
    QualitySignal(
        "punctuation", "n_punctuation", "word_chars", floor=0.05, tolerance=2.0
    ),
    QualitySignal("capitals", "n_capitals", "word_chars", floor=0.05, tolerance=2.5),
    QualitySignal("stutters", "n_stutters", "n_words", floor=0.08, tolerance=2.0),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", floor=0.3, tolerance=2.0),
    QualitySignal(
        "word_length", "word_chars", "n_words", floor=0.0, tolerance=1.6, two_sided=True
    ),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    spreads: float = 6.0,
    min_group: int = 30,
) -> DataFrame:
    """Measure every document and decide whether it is ``kept``.

    A document that passes the fixed rules is rejected if a signal lies beyond the :func:`fences` of
    its ``lang`` and ``source``. The fences widen for short texts, whose signals are noisy.

    Returns one row per row of ``docs``: the columns of :func:`measure`, the names of the signals
    that are ``outliers``, and ``kept``. Null and empty texts have no words and fail. Very long
    texts are measured whole. A null language or source is the group of the empty name. Repeated
    rows each count in the sketch, and equal signals get equal verdicts. Null ids are kept as they
    are. Other columns are ignored, and an empty table gives no rows.
    """
    measured = materialize(compute_quality_metrics(docs), "measured")
    limits = materialize(
        fences(build_signal_histograms(measured, signals), spreads, min_group), "fences"
    )
    judged = salted_join(measured, limits.drop("count"), limits.drop("fences"), ROW_KEY)

    def is_outlier(signal: QualitySignal) -> Column:
        fence = F.try_element_at("fences", F.lit(signal.name))
        distance = signal.level() - fence["median"]
        allowed = F.greatest(fence["margin"], F.lit(math.log(signal.tolerance)))
        noise = F.sqrt(1 + F.try_divide(F.lit(3 * _NOISY_WORDS), "n_words"))
        return (F.abs(distance) if signal.two_sided else distance) > allowed * noise

    outliers = F.array_compact(
        F.array(*(F.when(is_outlier(s), s.name) for s in signals))
    )
    return judged.select(*measured.columns, outliers.alias("outliers")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` keeps."""
    group = {name: text_or_empty(name) for name in GROUP}
    return drop_rows_by_key(docs, evaluate_quality(docs).where("NOT kept"), **group)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Count the words and the signs of junk in each whole text.

    Words are separated by ASCII white space. ``n_lines`` counts the lines that hold a word, and
    ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts the words in windows of
    five that occur twice or more. ``base_failed`` applies the fixed rules.
    """
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    )
    texts = select_keyed_texts(
        docs, *(text_or_empty(name).alias(name) for name in GROUP)
    )
    parts = texts.withColumns(
        {
            "words": split_words("text"),
            "lines": lines,
            # One pass over the text leaves the few characters that three of the counts are about.
            "marked": F.regexp_replace(
                "text", rf"[a-z{WHITESPACE}\p{{Ll}}\p{{Lo}}\p{{M}}]+", ""
            ),
        }
    )

    def characters(pattern: str) -> Column:
        return F.length("marked") - F.length(
            F.regexp_replace("marked", f"{pattern}+", "")
        )

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": characters(SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_punctuation": characters(r"[^\p{L}\p{N}]"),
        "n_stutters": F.size(
            F.filter("words", lambda word, i: word == F.get("words", i + 1))
        ),
        "n_capitals": characters(r"\p{Lu}"),
    }
    counted = parts.select(
        *texts.drop("text").columns,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def build_signal_histograms(
    measured: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """The ``count`` of documents by group, ``signal`` and ``bucket``. A union merges sketches."""
    buckets = (
        F.struct(
            F.lit(s.name).alias("signal"),
            F.round(s.level() / _BUCKET_WIDTH).alias("bucket"),
        )
        for s in signals
    )
    passed = measured.where("NOT base_failed").select(
        *GROUP, F.inline(F.array(*buckets))
    )
    return passed.groupBy(*GROUP, "signal", "bucket").count()


def fences(sketches: DataFrame, spreads: float = 6.0, min_group: int = 30) -> DataFrame:
    """For each group, its ``count`` and a map from each signal to its median and allowed margin.

    The margin is ``spreads`` times the distance from the median to the nearer quartile, which junk
    cannot inflate while it is a minority. A group of under ``min_group`` documents takes the merged
    sketch of its language, and a language that small takes the merged sketch of all.
    """
    sketches = materialize(sketches, "sketches")
    levels = [_quartile_fences(sketches, GROUP[:depth], spreads) for depth in (2, 1, 0)]
    chosen = levels[0].withColumn("basis", F.col("count"))
    for depth, wider in zip((1, 0), levels[1:]):
        keys = [*GROUP[:depth], "signal"]
        wider = wider.select(*keys, F.struct("count", "fence").alias("wider"))
        joined = salted_join(chosen, wider, sketches.groupBy(keys).count(), GROUP)
        own = F.struct(F.col("basis").alias("count"), "fence")
        best = F.when(F.col("basis") >= min_group, own).otherwise(F.col("wider"))
        chosen = joined.withColumns(
            {"basis": best["count"], "fence": best["fence"]}
        ).drop("wider")
    return chosen.groupBy(GROUP).agg(
        F.max("count").alias("count"),
        F.map_from_entries(F.collect_list(F.struct("signal", "fence"))).alias("fences"),
    )


def _quartile_fences(
    sketches: DataFrame, group: list[str], spreads: float
) -> DataFrame:
    """Merge the sketches within ``group``. Each then has a few hundred buckets at most."""
    keys = [*group, "signal"]
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
    whole = Window.partitionBy(keys)
    rank = F.sum("count").over(whole.orderBy("bucket")) / F.sum("count").over(whole)
    lower, median, upper = (
        _BUCKET_WIDTH * F.min(F.when(F.col("rank") >= share, F.col("bucket")))
        for share in (0.25, 0.5, 0.75)
    )
    margin = spreads * F.least(median - lower, upper - median)
    fence = F.struct(median.alias("median"), margin.alias("margin"))
    ranked = merged.withColumn("rank", rank)
    return ranked.groupBy(keys).agg(F.sum("count").alias("count"), fence.alias("fence"))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Most texts are cleared by their windows' hashes. The others sort the windows themselves."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))

    def window_at(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(windows, i + step)["window"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def cover(so_far: Column, start: Column) -> Column:
        fresh = F.least(start - so_far["last"], F.lit(REPEAT_WINDOW))
        return F.struct((so_far["words"] + fresh).alias("words"), start.alias("last"))

    # A lambda over an array of one element gives the sorted windows a name, so they are built once.
    in_order = F.array(F.sort_array(F.transform(starts, window_at)))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last"))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            F.aggregate(F.transform(in_order, repeated_starts)[0], nothing, cover)[
                "words"
            ]
        )
    )
