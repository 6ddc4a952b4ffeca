"""Quality rules whose thresholds follow each language and source.

Every text gets simple counts.  Quantile sketches of the derived rates are
built per language and source, and merged into sketches per language and of
everything, which serve small groups.  A text is dropped when a rate lies far
outside the bulk of its group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
INK = r"[^\x20\x09-\x0D]"

# Documents that a group needs for thresholds of its own.
LEAST_GROUP = 200
# A rate is far out beyond the upper quartile plus this many times the distance between median and quartile.
REACH = 6.0
# Sketch size: ranks are right to about 0.2 %.
SKETCH_K = 1024

# Rates, and the smallest distance between median and quartile that counts: below it, rates differ by chance.
SPREADS = {
    "word_length": 0.4,  # code points in a word
    "symbol_rate": 0.03,  # symbols for each word
    "line_rate": 0.01,  # repeated lines for each word
    "repeat_rate": 0.02,  # words in repeated windows for each word
}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value`` computed once, also where functions of array elements refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by the windows that occur more than once; ``hashes`` has one entry per window start."""
    no = F.lit(False)
    places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    repeated = bind(places, lambda all_: F.filter(
        all_,
        lambda e, i: F.coalesce(e["h"] == F.get(all_, i - 1)["h"], no) | F.coalesce(e["h"] == F.get(all_, i + 1)["h"], no),
    ))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda e: e["p"])),
        F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(5), p - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; drops the text.

    A null or blank text has none of them.
    """
    content = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    words = docs.select(
        *others,
        content.alias("content"),
        F.filter(F.split(content, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(content, "\n"), lambda x: x.rlike(INK)).alias("lines"),
    )
    windows = bind(F.transform("words", lambda w: F.xxhash64(w)), lambda codes: F.transform(
        F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 4, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(codes, i + k) for k in range(1, 5)]),
    ))
    windowed = words.select(*others, "content", "words", "lines", windows.alias("windows"))
    return windowed.select(
        *others,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("content") - F.length(F.regexp_replace("content", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def _limits(sketch: str) -> Column:
    """The largest rate that is not far out, for each rate."""
    out = []
    for name, spread in SPREADS.items():
        half, upper = (F.kll_sketch_get_quantile_double(f"{sketch}_{name}", F.lit(q)) for q in (0.5, 0.75))
        out.append((upper + F.lit(REACH) * F.greatest(upper - half, F.lit(spread))).alias(name))
    return F.struct(*out)


def thresholds(rates: DataFrame) -> DataFrame:
    """Upper limits of each rate for every language and source in ``rates``.

    A group of fewer than ``LEAST_GROUP`` documents takes its language's
    limits, and a small language those of all documents.
    """
    def merged(keys: list[str], sketches: DataFrame, name: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias(f"n_{name}"), *[F.kll_merge_agg_double(f"own_{r}").alias(f"{name}_{r}") for r in SPREADS]
        ).select(*keys, f"n_{name}", _limits(name).alias(name))

    sketches = rates.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r, F.lit(SKETCH_K)).alias(f"own_{r}") for r in SPREADS]
    )
    own = sketches.select("lang", "source", "n", _limits("own").alias("own"))
    by_lang = merged(["lang"], sketches, "wide").withColumnRenamed("lang", "of_lang")
    overall = merged([], sketches, "all")
    chosen = F.when(F.col("n") >= LEAST_GROUP, F.col("own")).when(F.col("n_wide") >= LEAST_GROUP, F.col("wide")).otherwise(F.col("all"))
    return (
        own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(overall))  # one row
        .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), chosen.alias("limits"))
    )


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Counts, and whether each text is kept.

    ``base_failed`` marks texts under 10 words or with more than 20 % of their
    words in repeated five-word windows; they set no thresholds and are never
    kept.  Null languages and sources form groups of their own.  Returns one
    row per input row: the id column, the counts, ``base_failed`` and ``kept``.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source")
    )
    counts = text_counts(rows)
    n = F.greatest(F.col("n_words"), F.lit(1))
    rates = counts.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "word_length": F.col("word_chars") / n,
        "symbol_rate": F.col("n_symbols") / n,
        "line_rate": F.col("n_dup_lines") / n,
        "repeat_rate": F.col("n_repeat_words") / n,
    }).checkpoint()
    limits = thresholds(rates.where("not base_failed"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    far_out = F.lit(False)
    for name in SPREADS:
        far_out |= F.col(name) > F.col("limits")[name]
    return rates.join(limits, same, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far_out, F.lit(False))).alias("kept"),
    )
