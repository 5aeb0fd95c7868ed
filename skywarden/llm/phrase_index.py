"""Benchmark decontamination with a positional inverted index.

Everything here is made of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tables import corpus_table

# Digits, ASCII letters and every character beyond ASCII form words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 48  # neighbouring phrases looked up together; with their last words they fill 64 bits
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def terms(text: Column) -> Column:
    """The words of a text in order, in their original case; NULL has none."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN), ""), F.array().cast("array<string>"))


def _keyed(docs: DataFrame) -> DataFrame:
    # Rows of one id and text have one result, so both together name them.
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("_id"), F.xxhash64("text").alias("_text"))


def build_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term, _id, _text, pos``: where each word of ``vocabulary`` stands in the documents.

    ``vocabulary`` has distinct lower-case words in ``term``. ``pos`` counts
    the words of a text from 0. The postings are stored as a table.
    """
    words = _keyed(docs).select("_id", "_text", F.posexplode(terms(F.col("text"))).alias("pos", "word"))
    found = words.select("_id", "_text", "pos", lower_ascii(F.col("word")).alias("term")).join(vocabulary, "term")
    return materialize(docs.sparkSession, found, "postings")


def phrase_windows(items: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words of each item, once, with the ids of its items.

    An item with fewer words, but some, is one run. Returns ``phrase`` (hash of
    the run), ``words``, ``items``, and one place where the run stands:
    ``source`` (hash of an item's words) and ``at`` (words before it there).
    """
    own = F.col("own")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(own) - length, F.lit(0))),
                       lambda at: F.struct(F.slice(own, at + 1, length).alias("words"), at.alias("at")))
    return (items.select("item_id", terms(lower_ascii(F.col("text"))).alias("own")).where(F.size("own") > 0)
            .select("item_id", F.xxhash64("own").alias("source"), F.explode(runs).alias("run"))
            .groupBy("run.words")
            .agg(F.collect_set("item_id").alias("items"), F.min(F.struct("source", "run.at")).alias("first"))
            .select(F.xxhash64(F.array_join("words", " ")).alias("phrase"), "words", "items", "first.*"))


def rarest_terms(docs: DataFrame, phrases: DataFrame, rarest: int) -> DataFrame:
    """``phrase, source, at, term, place``: the ``rarest`` words of each phrase by their count in the documents.

    ``place`` counts the words before that word in the phrase's source.
    """
    slots = phrases.select("phrase", "source", "at", F.posexplode("words").alias("offset", "term"))
    vocabulary = materialize(docs.sparkSession, slots.select("term").distinct(), "vocabulary")
    words = docs.select(F.explode(terms(F.col("text"))).alias("word")).select(lower_ascii(F.col("word")).alias("term"))
    counts = words.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n"))
    by_rarity = Window.partitionBy("phrase").orderBy("n", "offset")
    return (slots.join(counts, "term", "left").na.fill(0, ["n"])
            .withColumn("rank", F.row_number().over(by_rarity)).where(F.col("rank") <= rarest)
            .select("phrase", "source", "at", "term", (F.col("at") + F.col("offset")).alias("place")))


def phrase_starts(docs: DataFrame, phrases: DataFrame, rarest: int = 2) -> DataFrame:
    """Places where the ``rarest`` words of a phrase all stand at their distances.

    Only those words are indexed. Neighbouring phrases of a source mostly share
    them, so their posting lists are intersected together: each posting, moved
    back by the word's place in the source, says where the source would begin
    in the document, and sets the word's bit there. A phrase may start where
    all its bits are set. Places that share a bit can name a start too many,
    never one too few. Returns ``_id, _text, phrase, start``.
    """
    group = ["source", "block"]
    chosen = (rarest_terms(docs, phrases, rarest).withColumn("block", F.floor(F.col("at") / BLOCK))
              .withColumn("bit", F.expr("shiftleft(1L, place % 64)")))
    chosen = materialize(docs.sparkSession, chosen, "chosen")
    needs = chosen.groupBy(*group, "phrase", "at").agg(F.bit_or("bit").alias("needed"))
    sought = needs.groupBy(*group).agg(F.collect_list(F.struct("phrase", "at", "needed")).alias("sought"))
    postings = build_postings(docs, chosen.select("term").distinct())
    found = (postings.join(chosen.select(*group, "term", "place", "bit").distinct(), "term")
             .groupBy("_id", "_text", *group, (F.col("pos") - F.col("place")).alias("begin"))
             .agg(F.bit_or("bit").alias("bits")))
    complete = F.filter("sought", lambda p: p["needed"].bitwiseAND(F.col("bits")) == p["needed"])
    return (found.join(sought, group).select("_id", "_text", "begin", F.explode(complete).alias("p"))
            .select("_id", "_text", "p.phrase", (F.col("begin") + F.col("p.at")).alias("start")).where("start >= 0"))


def proximity_matches(docs: DataFrame, queries: DataFrame, within: int) -> DataFrame:
    """Places where all words of a query stand within ``within`` words, in any order.

    ``queries`` has ``query_id`` and ``text``. For each place of a query's
    rarest word, the other words' postings near it are looked up. Returns
    ``doc_id, query_id, pos``, the place of the rarest word. Queries without
    words match nothing; a word repeated in a query needs to stand there once.
    """
    asked = (queries.select("query_id", F.explode(F.array_distinct(terms(lower_ascii(F.col("text"))))).alias("term")))
    postings = build_postings(docs, asked.select("term").distinct())
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    ranked = (asked.join(counts, "term", "left").na.fill(0, ["n"])
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("n", "term")))
              .withColumn("others", F.count("*").over(Window.partitionBy("query_id")) - 1))
    place = ["_id", "_text", "query_id"]
    anchors = postings.join(ranked.where("rank = 1"), "term").select(*place, "pos", "others")
    near = postings.join(ranked.where("rank > 1"), "term").select(*place, "term", F.col("pos").alias("other"))
    # A span of `within` words around an anchor touches its own block of places and the two beside it.
    block = F.explode(F.array(*(F.floor(F.col("pos") / within) + i for i in (-1, 0, 1)))).alias("block")
    close = (anchors.select("*", block).join(near.withColumn("block", F.floor(F.col("other") / within)), [*place, "block"])
             .where(F.abs(F.col("other") - F.col("pos")) < within))
    # The anchor and one nearest place on either side of each other word decide whether a span holds them all.
    sides = close.groupBy(*place, "pos", "others", "term").agg(
        F.max(F.when(F.col("other") < F.col("pos"), F.col("other"))).alias("left"),
        F.min(F.when(F.col("other") > F.col("pos"), F.col("other"))).alias("right"))
    spans = sides.groupBy(*place, "pos", "others").agg(F.collect_list(F.struct("left", "right")).alias("sides"))
    lows = F.array_union(F.array("pos"), F.filter(F.transform("sides", lambda s: s["left"]), lambda x: x.isNotNull()))
    fits = F.exists(lows, lambda low: F.forall(F.col("sides"), lambda s: F.coalesce(s["left"] >= low, F.lit(False))
                                               | F.coalesce(s["right"] < low + within, F.lit(False))))
    alone = anchors.where("others = 0").select(*place, "pos")
    found = spans.where((F.size("sides") == F.col("others")) & fits).select(*place, "pos").unionByName(alone)
    ids = _keyed(docs).select("doc_id", "_id", "_text").distinct()
    return ids.join(found, ["_id", "_text"]).select("doc_id", "query_id", "pos").distinct()


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 10, rarest: int = 2) -> DataFrame:
    """``docs`` with a struct ``overlap``: what each document shares with the items' phrases.

    A phrase is a run of ``length`` words of an item (``item_id``, ``text``), or
    a shorter item as a whole. Words are compared with A-Z in lower case,
    whatever stands between them. Candidates come from the postings of the
    phrases' rarest words; each is then compared with the document's own words.

    ``overlap`` has ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (sorted ids of items with an occurrence) and ``spans`` (start and
    length of each occurrence, in words). NULL and empty texts have no words;
    items without words, and an empty item table, match nothing. An item
    without an id hits words but is not listed. A column already called
    ``overlap`` is replaced.
    """
    spark = docs.sparkSession
    phrases = materialize(spark, phrase_windows(items, length), "phrases")
    starts = phrase_starts(docs, phrases, rarest)
    places = (starts.join(phrases.select("phrase", "items", F.size("words").alias("size")), "phrase")
              .groupBy("_id", "_text").agg(F.collect_list(F.struct("start", "size", "phrase", "items")).alias("_places")))
    held = materialize(spark, _confirmed(docs, materialize(spark, places, "places")), "held")
    none = {name: F.array().cast(held.schema["_held"].dataType[name].dataType) for name in ("items", "spans")}
    return (docs.withColumns({"_id": F.coalesce("doc_id", F.lit(0)), "_text": F.xxhash64("text"),
                              "_n_words": F.size(terms(F.col("text"))).cast("long")})
            .join(held, ["_id", "_text"], "left")
            .withColumn("overlap", F.struct(
                F.col("_n_words").alias("n_words"), F.coalesce("_held.n_hit", F.lit(0).cast("long")).alias("n_hit"),
                *(F.coalesce(f"_held.{name}", empty).alias(name) for name, empty in none.items())))
            .drop("_id", "_text", "_n_words", "_held"))


def _confirmed(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``_id, _text, _held``: what the places that do hold their phrase add up to, for each document in ``places``."""
    # Few documents have places. Their bare keys pick out the texts, so that the others need not be moved.
    keys = materialize(docs.sparkSession, places.select("_id", "_text"), "keys")
    texts = _keyed(docs).join(keys, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"])
    found = F.col("_found")
    # As a lambda's argument the words are split once for each text, not again for each place.
    same = F.transform(F.array(terms(F.col("text"))), lambda words: F.filter("_places", lambda p: F.xxhash64(lower_ascii(
        F.array_join(F.slice(words, p["start"] + 1, p["size"]), " "))) == p["phrase"]))[0]
    hit = F.aggregate(found, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda so_far, p: F.struct(
        F.greatest(so_far["end"], p["start"] + p["size"]).alias("end"),
        (so_far["n"] + F.greatest(p["start"] + p["size"] - F.greatest(so_far["end"], p["start"]), F.lit(0))).alias("n")))
    return (texts.join(places, ["_id", "_text"]).select("_id", "_text", F.array_sort(same).alias("_found"))
            .select("_id", "_text", F.struct(
                hit["n"].cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda p: p["items"])))).alias("items"),
                F.transform(found, lambda p: F.struct(p["start"].alias("start"), p["size"].alias("length"))).alias("spans"))
                .alias("_held")))


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the items of ``benchmark``, and in which."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = find_phrases(docs, corpus_table(spark, root, "benchmark")).select("doc_id", "overlap.*")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
