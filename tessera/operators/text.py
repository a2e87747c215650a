"""Token and phrase counting over text columns; every step is a JVM-side expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import PHRASE_DELIMITERS, WHITESPACE_DELIMITERS, WORD_DELIMITERS, tokens
from tessera.sources.sinks import stored


def tokenize(df: DataFrame, text: str, delimiters: str = WHITESPACE_DELIMITERS, out: str = "token",
             position: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per token (a longest run of non-delimiters); optional zero-based position in its text."""
    cols = [F.col(c) for c in (keep or [])]
    arr = tokens(text, delimiters)
    if position:
        return df.select(*cols, F.posexplode(arr).alias(position, out)).withColumn(position, F.col(position).cast("int"))
    return df.select(*cols, F.explode(arr).alias(out))


def word_count(df: DataFrame, text: str, delimiters: str = WHITESPACE_DELIMITERS, out: str = "n") -> DataFrame:
    """Occurrences of every token, case and punctuation kept, compared code point by code point."""
    return tokenize(df, text, delimiters).groupBy("token").agg(F.count(F.lit(1)).alias(out))


def lower_token_count(df: DataFrame, text: str, delimiters: str, out: str = "n", token: str = "token") -> DataFrame:
    """Occurrences of every lower-cased token (full Unicode case rules, independent of locale). Tokens
    are cut first: a letter's lower case can depend on what stands after it."""
    return (tokenize(df, text, delimiters, out=token).select(F.lower(token).alias(token))
            .groupBy(token).agg(F.count(F.lit(1)).alias(out)))


def phrase_count(df: DataFrame, text: str, delimiters: str = PHRASE_DELIMITERS, min_count: int = 2,
                 out: str = "n") -> DataFrame:
    """Lower-cased phrases between punctuation delimiters (spaces kept inside tokens), with total
    count at least ``min_count``. The threshold is applied after the final aggregation, never to
    partial counts, so a phrase seen once in each of two files still counts 2."""
    counts = lower_token_count(df, text, delimiters, out=out)
    return counts.where(F.col(out) >= min_count)


def term_weights(df: DataFrame, document: str, text: str, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """``(document, word, n, n_documents, weight)``: how much each word sets its document apart.

    ``weight`` is the word's occurrences times ln(documents / documents with the word), so a word found in every
    document weighs nothing. Words are lower-cased. Documents without a word count as documents. The text is read
    once: its words are counted per document and stored, and both numbers of documents come from these counts."""
    words = df.select(F.col(document).alias("document"), F.explode_outer(tokens(text, delimiters)).alias("word"))
    counts = stored(words.select("document", F.lower("word").alias("word")).groupBy("document", "word")
                    .agg(F.count(F.lit(1)).alias("n")), "word-counts")
    documents = counts.select("document").distinct().count()
    counts = counts.where(F.col("word").isNotNull())
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_documents"))
    weight = F.col("n") * F.log(F.lit(float(documents)) / F.col("n_documents"))
    return counts.join(spread, "word").select(F.col("document").alias(document), "word", "n", "n_documents", weight.alias("weight"))


def collocations(df: DataFrame, text: str, min_count: int = 2, delimiters: str = PHRASE_DELIMITERS) -> DataFrame:
    """``(first, second, n, lift)``: lower-cased words that follow each other with only spaces between them.

    ``lift`` is how much more often the pair occurs than if its first words and second words met by chance. Pairs
    seen less than ``min_count`` times are left out, but count towards the chance of the others."""
    phrases = df.select(F.explode(tokens(text, delimiters)).alias("phrase"))
    words = phrases.select(F.transform(tokens("phrase", " "), F.lower).alias("words")).where(F.size("words") > 1)
    after = F.size("words") - 1
    pairs = words.select(F.explode(F.arrays_zip(F.slice("words", F.lit(1), after).alias("first"),
                                                F.slice("words", F.lit(2), after).alias("second"))).alias("pair"))
    counts = stored(pairs.groupBy(F.col("pair.first").alias("first"), F.col("pair.second").alias("second"))
                    .agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    total = float(counts.agg(F.sum("n")).first()[0] or 0)
    firsts = counts.groupBy("first").agg(F.sum("n").cast("double").alias("n_first"))
    seconds = counts.groupBy("second").agg(F.sum("n").cast("double").alias("n_second"))
    lift = F.col("n") * F.lit(total) / (F.col("n_first") * F.col("n_second"))
    return (counts.where(F.col("n") >= min_count).join(firsts, "first").join(seconds, "second")
            .select("first", "second", "n", lift.alias("lift")))


#: Hash buckets that tell which words rows are looked up by. They bound what every task is sent.
WORD_BUCKETS = 1 << 18


def rows_with_all_words(df: DataFrame, document: str, text: str, sets: DataFrame, delimiters: str = WORD_DELIMITERS) -> DataFrame:
    """For each distinct array ``words`` of ``sets``: ``(words, n_rows, n_documents)``, how many rows of ``df`` hold
    all of these lower-cased words, and in how many documents. Sets that no row holds are absent.

    Rows of a document with the same words are counted once and weighted. A set only meets the rows that hold its
    rarest word, so frequent words cost nothing unless a set has no other. Rows travel once for each word that may be
    the rarest of a set, as one text of their words, which takes far less room than an array. Together they are far
    larger than they are stored, as are long sets that travel once per word, so the joins must not gather them in one
    place: they are merge joins. A mask of word hashes rules out most pairs before their words are looked for."""
    gap = delimiters[0]  # stands in no word

    def mask(words: Column) -> Column:
        return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))))

    def bucket(word: str) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS))

    held = F.array_sort(F.array_distinct(F.transform(tokens(text, delimiters), F.lower)))
    words = F.split("held", rf"\Q{gap}\E")
    rows = stored(df.select(F.col(document).alias("document"), F.array_join(held, gap).alias("held")).where("held <> ''")
                  .groupBy("document", "held").agg(F.count(F.lit(1)).alias("n")).withColumn("has", mask(words)), "row-words")
    spread = rows.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_rows"))
    sets = sets.select("words").distinct()
    rarest = stored(sets.select("words", F.explode("words").alias("word")).join(spread.hint("merge"), "word")
                    .groupBy("words").agg(F.min_by("word", F.struct("n_rows", "word")).alias("word"), F.count(F.lit(1)).alias("n_known"))
                    .where(F.col("n_known") == F.size("words")).select("words", "word", mask(F.col("words")).alias("needs")), "rarest-words")
    sought = F.broadcast(rarest.select(bucket("word").alias("bucket")).distinct())
    places = (rows.select("document", F.concat(F.lit(gap), "held", F.lit(gap)).alias("held"), "has", "n", F.explode(words).alias("word"))
              .join(sought, bucket("word") == F.col("bucket"), "left_semi"))
    found = (places.join(rarest.hint("merge"), "word")
             .where(F.col("has").bitwiseAND(F.col("needs")) == F.col("needs"))
             .where((F.size("words") == 1) | F.forall("words", lambda w: F.contains("held", F.concat(F.lit(gap), w, F.lit(gap))))))
    return (found.groupBy("words", "document").agg(F.sum("n").alias("n"))
            .groupBy("words").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_documents")))
