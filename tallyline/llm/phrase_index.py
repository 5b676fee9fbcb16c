"""Find benchmark passages in a corpus with a positional inverted index, so that they can be kept out of training.

The index holds one entry for every occurrence of a benchmark word in the corpus: text, place and word. A
phrase is found by intersecting the lists of its words, each shifted by the word's place in the phrase: the
list of its rarest word gives the possible starts, the lists of the next two leave few of them, and the
lists of all others confirm the rest. Frequent words are thus only looked up where a phrase may really
stand. Loose matches need no order: the rarest words of an item within a short stretch of text.

Everything is built of joins and aggregations, so no list and no text is ever gathered. The small tables
that select index entries are written first: Spark then knows their size, and as long as that is below its
broadcast threshold, the index is only scanned and never shuffled whole.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_table, stored, text_or_empty

#: Runs of ASCII digits, ASCII letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
#: A loose match has this many of an item's rarest words within this many words of text.
NEAR_WORDS, NEAR_SPAN = 5, 50
#: Stands for the text itself in the index; no word is empty.
TEXT_ENTRY = ""


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))


def item_phrases(items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Every different run of ``length`` words in the items' texts: phrase (a number), words and the items it is from.

    A shorter text is one phrase; a text without words gives none.
    """
    runs = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    found = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(text_or_empty()).alias("words"))
    found = found.where(F.size("words") > 0).select("item", F.explode(F.transform(runs, lambda i: F.slice("words", i, length))).alias("words"))
    grouped = found.groupBy("words").agg(F.collect_set("item").alias("items"))
    return stored(grouped.select(F.monotonically_increasing_id().alias("phrase"), "words", "items"), "phrases")


def build_index(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Entries (text, place from 1, word) of the phrases' words, and one of every text at place 0, with its id and length."""
    vocabulary = phrases.select(F.explode("words").alias("word")).union(phrases.sparkSession.createDataFrame([(TEXT_ENTRY,)], "word string")).distinct()
    numbered = texts.select(F.monotonically_increasing_id().alias("text"), "doc_id", words(text_or_empty()).alias("words"))
    entries = numbered.select("text", "doc_id", F.size("words").cast("long").alias("n_words"),
                              F.posexplode(F.concat(F.array(F.lit(TEXT_ENTRY)), "words")).alias("place", "word"))
    return stored(entries.join(stored(vocabulary, "vocabulary"), "word", "left_semi").select("text", "doc_id", "n_words", "place", "word"), "postings")


def word_counts(index: DataFrame) -> DataFrame:
    """How often each indexed word occurs."""
    return stored(index.where(F.col("word") != TEXT_ENTRY).groupBy("word").agg(F.count("*").alias("count")), "word-counts")


def exact_matches(index: DataFrame, counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every occurrence of every phrase: text, start (place of its first word), phrase and its length."""
    placed = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("shift", "word"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shift", "word")))
    # A phrase with a word that never occurs misses it here and is left out.
    ranked = placed.join(counts, "word").groupBy("phrase", "length").agg(rarest_first.alias("lists")).where(F.size("lists") == F.col("length"))
    ranked = stored(ranked, "ranked-phrases")
    first = ranked.select("phrase", "length", F.get("lists", F.lit(0)).alias("list")).select("phrase", "length", "list.shift", "list.word")
    starts = index.join(first, "word").select("text", (F.col("place") - F.col("shift")).alias("start"), "phrase", "length", "n_words")
    starts = starts.where((F.col("start") >= 1) & (F.col("start") + F.col("length") - 1 <= F.col("n_words"))).drop("n_words")
    for nth in (2, 3):
        starts = stored(_intersected(starts, index, ranked.select("phrase", F.slice("lists", nth, 1).alias("lists"))), "likely-matches")
    likely = stored(starts.select("text").distinct(), "likely-texts")
    rest = ranked.select("phrase", F.slice("lists", F.lit(4), F.size("lists")).alias("lists"))
    return stored(_intersected(starts, index.join(likely, "text", "left_semi"), rest), "matches")


def _intersected(starts: DataFrame, index: DataFrame, lists: DataFrame) -> DataFrame:
    """The starts that all the given lists of their phrase confirm."""
    known = ["text", "start", "phrase", "length"]
    wanted = lists.select("phrase", F.size("lists").alias("n"), F.explode_outer("lists").alias("list"))
    asked = starts.join(wanted, "phrase").select(*known, "n", (F.col("start") + F.col("list.shift")).alias("place"), F.col("list.word").alias("word"))
    entries = index.join(stored(wanted.select("list.word").distinct(), "looked-up"), "word", "left_semi").select("text", "place", "word")
    met = asked.where("n > 0").join(entries, ["text", "place", "word"]).groupBy(*known, "n").count().where("count = n")
    return asked.where("n = 0").select(*known).union(met.select(*known))


def near_matches(index: DataFrame, counts: DataFrame, phrases: DataFrame, n: int = NEAR_WORDS, span: int = NEAR_SPAN) -> DataFrame:
    """Texts and items (text, item) where the ``n`` rarest words of the item stand within ``span`` words, in any order.

    Items with fewer different words in the corpus are not looked for.
    """
    item_words = phrases.select(F.explode("items").alias("item"), "words").select("item", F.explode("words").alias("word")).distinct()
    by_count = Window.partitionBy("item").orderBy("count", "word")
    rarest = item_words.join(counts, "word").withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= n)
    rarest = rarest.withColumn("known", F.count("*").over(Window.partitionBy("item"))).where(F.col("known") == n).select("item", "word")
    rarest = stored(rarest, "rarest-words")
    stretch = Window.partitionBy("text", "item").orderBy("place").rangeBetween(0, span - 1)
    together = index.join(rarest, "word").select("text", "item", F.size(F.collect_set("word").over(stretch)).alias("met"))
    return together.where(F.col("met") == n).select("text", "item").distinct()


def contamination(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Per text: words, words inside a phrase of an item, the items found, and items found loosely.

    ``texts`` needs doc_id and text, ``items`` item_id and text; other columns play no part. Missing texts have no
    words. Rows with equal ids count on their own. Items without an id are listed as an empty text. Without
    items nothing is hit; without texts there are no rows.
    """
    phrases = item_phrases(items)
    index = build_index(texts, phrases)
    counts = word_counts(index)
    matches = exact_matches(index, counts, phrases)
    end = F.col("start") + F.col("length") - 1
    before = Window.partitionBy("text").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.greatest(end - F.greatest(F.col("start") - 1, F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    hits = matches.select("text", new_words.alias("hit")).groupBy("text").agg(F.sum("hit").alias("n_hit"))
    found = matches.select("text", "phrase").distinct().join(phrases.select("phrase", "items"), "phrase")
    listed = found.select("text", F.explode("items").alias("item")).groupBy("text").agg(F.sort_array(F.collect_set("item")).alias("items"))
    near = near_matches(index, counts, phrases).groupBy("text").agg(F.count("*").alias("n_near_items"))
    texts = index.where(F.col("word") == TEXT_ENTRY).select("text", "doc_id", "n_words")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return texts.join(hits, "text", "left").join(listed, "text", "left").join(near, "text", "left").select(
        "doc_id", "n_words", zero("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), zero("n_near_items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document stands in the benchmark, and in which of its items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "utf-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near_items")
