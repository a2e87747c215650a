"""Finding benchmark passages in documents by winnowed fingerprints, with DataFrame functions only.

A window is ten consecutive words of a benchmark item, or the whole item if it is shorter. From each
window's five-word hashes only the smallest is its fingerprint. Both sides choose it by the window's
words alone, so a document that holds a window holds its fingerprint. Documents meet the benchmark on
fingerprints first; the windows behind the shared ones are then compared word by word, and runs of
found windows extend to whole passages.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import keep, table

#: Words: runs of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(F.col(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, although lambdas in ``use`` repeat it."""
    return F.get(F.transform(F.array(value), use), 0)


def _minima(folded: Column, span: int, gram: int) -> Column:
    """The smallest hash of ``gram`` words in every window of ``span`` words, in order."""
    gram = min(gram, span)

    def smallest(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - (span - gram + 1))
        return F.transform(starts, lambda i: F.least(F.get(hashes, i), *(F.get(hashes, i + j) for j in range(span - gram + 1))))

    def windows(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - gram),
                             lambda i: F.xxhash64(F.lit(span), *(F.get(words, i + j) for j in range(gram))))
        return F.when(F.size(words) >= span, _once(hashes, smallest)).otherwise(F.array().cast("array<bigint>"))

    return _once(folded, windows)


def _folded(text: str) -> Column:
    """The words of a text in lower case, and an empty word at an end where the text has other
    characters. This folds more than A-Z, alike on both sides, so it can only add candidates."""
    lower = F.replace(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("\u03c2"), F.lit("\u03c3"))
    return F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _with_minima(df: DataFrame, spans: list[int], gram: int) -> DataFrame:
    """Add ``minima_<span>`` for each window length, from exactly cut words."""
    fold = F.transform("words", lambda w: F.replace(F.lower(w), F.lit("\u03c2"), F.lit("\u03c3")))
    return df.select("*", *(_minima(fold, s, gram).alias(f"minima_{s}") for s in spans))


def _windows(df: DataFrame, keys: list[str], spans: list[int], wanted: Callable[[Column, int], Column]) -> DataFrame:
    """One row ``(*keys, start, span, minimum, window)`` per window that ``wanted(minimum, span)``
    picks, its words with A-Z lower-cased."""
    plain = F.transform("words", lambda w: F.translate(w, string.ascii_uppercase, string.ascii_lowercase))

    def of(span: int) -> Column:
        numbered = F.transform(F.col(f"minima_{span}"), lambda m, i: F.struct(i.alias("start"), m.alias("minimum")))
        chosen = F.filter(numbered, lambda x: wanted(x["minimum"], span))
        return _once(plain, lambda words: F.transform(chosen, lambda x: F.struct(
            x["start"].alias("start"), F.lit(span).alias("span"), x["minimum"].alias("minimum"),
            F.concat_ws(" ", F.slice(words, x["start"] + 1, span)).alias("window"))))

    return df.select(*keys, F.inline(F.flatten(F.array(*map(of, spans)))))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Per row of ``docs``: which benchmark items occur in it and how many of its words they cover.

    Returns doc_id, digest (the text's MD5), n_words, n_hit (words inside any occurrence of an item's window), n_items,
    item_ids (sorted as strings) and contaminated. Null and empty texts have no words; repeated rows
    and ids are judged each by its own text; an empty benchmark hits nothing; an item without an id
    covers words but isn't counted; other columns are ignored."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    # At most ``window`` different lengths, whatever the size of the benchmark.
    spans = sorted(r[0] for r in items.select(length.alias("n")).where("n > 0").distinct().collect()) or [window]
    own = _with_minima(items.where(F.size("words") > 0).withColumn("own", length), spans, gram)
    sources = keep(_windows(own, ["item_id"], spans, lambda minimum, span: F.col("own") == span)
                   .select("item_id", "window", "minimum").distinct(), "benchmark-windows")

    # Texts are told apart by their digest, so copies count as one text here.
    texts = docs.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"), _folded("text").alias("words"))
    ends = (F.get("words", F.lit(0)) == "").cast("int") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    minima = F.flatten(F.array(*(_minima(F.col("words"), span, gram) for span in spans)))
    marked = keep(texts.select("doc_id", "digest", (F.size("words") - ends).cast("long").alias("n_words"),
                               F.array_distinct(minima).alias("minima")), "document-fingerprints")
    shared = (marked.select("digest", F.explode("minima").alias("minimum"))
              .join(sources.select("minimum").distinct(), "minimum", "left_semi")
              .groupBy("digest").agg(F.collect_set("minimum").alias("shared")))

    # Only texts that share a fingerprint are cut into words again, and only their windows behind it.
    suspects = (docs.select(F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"), "text")
                .join(shared, "digest").select("digest", "shared", _words("text").alias("words")))
    hits = _windows(_with_minima(suspects, spans, gram), ["digest"], spans,
                    lambda minimum, span: F.array_contains("shared", minimum)).drop("minimum").distinct()
    by_window = sources.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    hits = keep(hits.join(by_window, "window").select("digest", "start", (F.col("start") + F.col("span")).alias("end"), "items"),
                "benchmark-hits")
    earlier = Window.partitionBy("digest").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    lengths = hits.withColumn("covered", covered).groupBy("digest").agg(F.sum("covered").alias("n_hit"))
    found = (hits.select("digest", F.explode("items").alias("item")).groupBy("digest")
             .agg(F.sort_array(F.collect_set("item")).alias("item_ids")))
    return (marked.select("doc_id", "digest", "n_words").join(lengths.join(found, "digest", "left"), "digest", "left")
            .select("doc_id", "digest", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    return (find_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
            .select("doc_id", "n_words", "n_hit", "n_items",
                    F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated"))
