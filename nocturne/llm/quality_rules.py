"""Quality rules whose thresholds follow the data.

Fixed cut-offs misjudge languages and sources that differ from the average. Here every
language and source gets its own: a quantile sketch per group and measure shows
where the bulk of its texts lie, and texts far outside it are rejected. Sketches of
parts merge, so each task sends one per group and not its rows.

A group with much junk would find junk normal. So copies of a text count once, and
no group's threshold is above the one that is usual among the sources of its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.llm.common import ROW, documents, fields, keep_rows, stored, with_row_keys

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Shares of a text that are high in junk, and the least distance above the upper
# quartile that counts as far: below it, a group whose texts are nearly all
# alike would reject a text for a single symbol.
SHARES = {"symbol_share": 0.05, "capital_share": 0.3, "line_repeat_share": 0.5, "repeat_share": 0.3}
SPREAD = 6.0
# With so many texts, a source's own thresholds count as much as the usual ones of its language.
HALF_WEIGHT = 200
ACCURACY = 1000
# The sources of a language are dealt into so many panels to find its usual thresholds.
# Small sources share a panel, and the largest source fills only one.
PANELS = 64

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capital_words", "n_lines")


def count_text(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``_COUNTS`` for one text; all 0 for a null or blank one."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            if often[window] > 1:
                inside[i:i + 3] = b"\1\1\1"
        repeated = sum(inside)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, sum(map(bytes.isupper, words)), len(lines))


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                source: str = "source") -> DataFrame:
    """``id``, ``lang``, ``source``, ``text_hash`` and the numbers of ``_COUNTS`` for every row."""
    rows = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                       F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_text(t.as_py()) for t in batch.column(4)]
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64()) for _ in _COUNTS]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], [*batch.schema.names[:4], *_COUNTS])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:4])
    return rows.mapInArrow(run, kept + "".join(f", {c} long" for c in _COUNTS))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _limits(texts: DataFrame, *group: str) -> DataFrame:
    """The number of distinct texts of each group, ``n``, and for every share where far above their bulk begins."""
    sketches = [F.percentile_approx(s, [0.25, 0.75], ACCURACY).alias(s) for s in SHARES]
    limits = [(F.col(s)[1] + F.greatest(F.lit(slack), SPREAD * (F.col(s)[1] - F.col(s)[0]))).alias(s)
              for s, slack in SHARES.items()]
    distinct = texts.select(*group, "text_hash", *SHARES).distinct()
    return distinct.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *sketches).select(*group, "n", *limits)


def usual_limits(texts: DataFrame) -> DataFrame:
    """For each language, the median limit of its panels of sources.

    The median of all languages' panels counts as one panel more, so a language with a
    single source has more to go by than that source.
    """
    panel = F.pmod(F.xxhash64("source"), F.lit(PANELS))
    panels = stored(_limits(texts.withColumn("panel", panel), "lang", "panel"), "panel-limits")
    medians = [F.percentile_approx(s, 0.5, ACCURACY).alias(s) for s in SHARES]
    common = panels.select("lang").distinct().crossJoin(panels.agg(*medians))
    return panels.select("lang", *SHARES).union(common).groupBy("lang").agg(*medians)


def group_thresholds(texts: DataFrame) -> DataFrame:
    """For each language and source, the value of every share above which a text is rejected.

    It is the usual limit of the language, lowered towards a stricter one of the source
    the more texts the source has.
    """
    own = _limits(texts, "lang", "source")
    weight = F.col("n") / (F.col("n") + HALF_WEIGHT)
    usual = usual_limits(texts).withColumnsRenamed({"lang": "_lang"} | {s: f"usual_{s}" for s in SHARES})
    return own.join(usual, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "lang", "source",
        *[(F.col(f"usual_{s}") - weight * F.greatest(F.col(f"usual_{s}") - F.col(s), F.lit(0.0))).alias(f"max_{s}")
          for s in SHARES])


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """One row per input row: its counts, its shares with their thresholds, and the verdict.

    ``base_failed`` marks texts with under MIN_WORDS words, or with over
    MAX_REPEAT_PERCENT percent of their words in repeated three-word windows; these
    do not shape the thresholds. ``kept`` is false for them and for texts above a
    threshold of their language and source. Null texts count as empty; a null
    language or source is a group of its own; rows that repeat a key are judged one by one.
    Other columns are ignored; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    shares = stored(text_counts(docs, key, text, lang, source).withColumns({
        "base_failed": failed,
        "symbol_share": _share("n_symbols", "word_chars"),
        "capital_share": _share("n_capital_words", "n_words"),
        "line_repeat_share": _share("n_dup_lines", "n_lines"),
        "repeat_share": _share("n_repeat_words", "n_words"),
    }), "text-shares")
    limits = group_thresholds(shares.where("not base_failed"))
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    above = F.lit(False)
    for s in SHARES:
        above |= F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False))
    return (shares.join(limits, same, "left").drop("_lang", "_source", "text_hash")
            .withColumn("kept", ~F.col("base_failed") & ~above).withColumnRenamed("id", key))


def drop_low_quality(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """The rows of ``docs`` that pass the rules, columns unchanged; ``from_files`` as in ``with_row_keys``."""
    keyed = with_row_keys(docs, from_files)
    return keep_rows(keyed, judge_quality(fields(keyed, "text", "lang", "source"), ROW).where("kept"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    judged = judge_quality(documents(spark, tables_dir, "doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *SHARES)
