"""Find benchmark passages in training documents with a positional inverted index.

A benchmark item is cut into phrases of 13 consecutive words.  The two words of
a phrase that are rarest in the training text anchor it.  Where the anchors
occur in the documents is stored as postings (word, document, position); each
posting minus the word's offset in the phrase is a place where the phrase may
begin, and only places that both anchors agree on are compared word by word.
Places where the anchors miss each other by a few words are reported as
proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.expressions import ascii_lower
from tokenlake.sources.paths import stored

#: Everything that separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def letters_and_digits(text: Column) -> Column:
    """Words of a text; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def phrases(items: DataFrame, length: int) -> DataFrame:
    """``item_id, phrase, terms`` for every phrase of every item.

    An item with fewer words is one phrase, one without words has none.
    ``phrase`` is a hash of the words with A-Z lower-cased; ``terms`` are the
    words fully lower-cased, as the index spells them: each by itself, since the
    lower case of some letters depends on what stands next to them.
    """
    cut = items.select("item_id", letters_and_digits(ascii_lower(F.col("text"))).alias("w")).filter(F.size("w") > 0)
    cut = cut.withColumn("t", F.transform("w", F.lower))
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))).alias("start")
    return (
        cut.select("*", start)
        .select(
            "item_id", F.xxhash64(F.slice("w", F.col("start"), length)).alias("phrase"), F.slice("t", F.col("start"), length).alias("terms")
        )
        .distinct()
    )


def anchors(found: DataFrame, documents: DataFrame) -> DataFrame:
    """The two rarest words of each phrase: ``phrase, size, term, offset, other, other_offset``.

    Counts cover all documents.  A phrase with a word that no document holds
    cannot occur and is left out; a phrase of one word has itself as the other.
    """
    spelled = found.select("phrase", "terms").distinct()
    wanted = stored(spelled.select(F.explode("terms").alias("term")).distinct(), "benchmark-terms")
    held = documents.select(F.explode(letters_and_digits(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    counts = stored(held.join(wanted, "term").groupBy("term").count(), "term-counts")
    ranked = (
        spelled.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
        .join(counts, "term")
        .groupBy("phrase", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias("r"))
        .filter(F.size("r") == F.col("size"))
    )
    other = F.coalesce(F.get("r", F.lit(1)), F.col("r")[0])
    return ranked.select(
        "phrase",
        "size",
        F.col("r")[0]["term"].alias("term"),
        F.col("r")[0]["offset"].alias("offset"),
        other["term"].alias("other"),
        other["offset"].alias("other_offset"),
    )


def index_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Store ``term, doc_id, position`` for every occurrence of the given words in the documents."""
    every = documents.select("doc_id", F.posexplode(letters_and_digits(F.col("text"))).alias("position", "word"))
    every = every.select("doc_id", "position", F.lower("word").alias("term"))
    return stored(every.join(terms, "term").select("term", "doc_id", "position"), "postings")


def intersect(postings: DataFrame, anchored: DataFrame, slack: int) -> DataFrame:
    """Where both anchors put a phrase: ``doc_id, phrase, size, start, apart``.

    ``apart`` is the distance between the two places, at most ``slack``; it is
    0 for a phrase whose anchors stand as in the benchmark.
    """
    width = slack + 1
    one = postings.join(anchored, "term").select("doc_id", "phrase", "size", (F.col("position") - F.col("offset")).alias("start"))
    two = postings.withColumnRenamed("term", "other").join(anchored, "other")
    two = two.select("doc_id", "phrase", (F.col("position") - F.col("other_offset")).alias("there"))
    bucket = F.floor(F.col("there") / width)
    near = two.withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    apart = F.abs(F.col("start") - F.col("there"))
    return (
        one.withColumn("bucket", F.floor(F.col("start") / width))
        .join(near, ["doc_id", "phrase", "bucket"])
        .filter(apart <= slack)
        .groupBy("doc_id", "phrase", "size", "start")
        .agg(F.min(apart).alias("apart"))
    )


def covered(places: Column) -> Column:
    """Number of words under sorted ``(start, size)`` places, overlaps counted once."""

    def add(acc: Column, x: Column) -> Column:
        end = x["start"] + x["size"]
        new = F.greatest(F.lit(0), end - F.greatest(x["start"], acc["reach"]))
        return F.struct(F.greatest(acc["reach"], end).alias("reach"), (acc["n"] + new).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")), add, lambda acc: acc["n"].cast("long"))


def find_contamination(documents: DataFrame, items: DataFrame, length: int = 13, slack: int = 2) -> DataFrame:
    """``doc_id, n_words, n_hit, items, n_near`` for every document.

    ``n_hit`` counts the document's words inside an exact phrase, ``items``
    lists the items with such a phrase as strings in order, and ``n_near``
    counts places where a phrase's anchors stand close to each other but the
    phrase itself does not.  NULL texts have no words; NULL item ids mark words
    but are not listed.  ``doc_id`` identifies a document; an empty benchmark
    finds nothing.  Other columns are ignored.
    """
    read = documents.select("doc_id", "text")
    found = stored(phrases(items, length), "benchmark-phrases")
    anchored = stored(anchors(found, read), "phrase-anchors")
    terms = anchored.select("term").union(anchored.select("other")).distinct()
    postings = index_postings(read, stored(terms, "anchor-terms"))
    candidates = stored(
        intersect(postings, anchored, slack)
        .groupBy(F.col("doc_id").alias("candidate"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "size", "phrase", "apart"))).alias("places")),
        "phrase-candidates",
    )

    def exact(text: Column) -> Column:
        same = lambda w: F.filter(
            "places",
            lambda x: (x["apart"] == 0) & (x["start"] >= 0) & (F.xxhash64(F.slice(w, F.greatest(x["start"], F.lit(0)) + 1, x["size"])) == x["phrase"]),
        )
        return F.when(F.col("places").isNotNull(), F.transform(F.array(letters_and_digits(ascii_lower(text))), same)[0])

    # Texts are dealt by id at every size, so the plan doesn't change as the data grow.
    checked = stored(
        read.join(candidates.hint("merge"), F.col("doc_id") == F.col("candidate"), "left").select(
            "doc_id",
            F.size(letters_and_digits(F.col("text"))).cast("long").alias("n_words"),
            exact(F.col("text")).alias("hits"),
            F.coalesce(F.size("places"), F.lit(0)).alias("n_places"),
        ),
        "checked-phrases",
    )
    named = (
        checked.select("doc_id", F.explode(F.array_distinct(F.transform("hits", lambda x: x["phrase"]))).alias("phrase"))
        .join(found.select("phrase", F.col("item_id").cast("string").alias("item")), "phrase")
        .groupBy(F.col("doc_id").alias("d"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return checked.join(named, F.col("doc_id") == F.col("d"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce(covered(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        (F.greatest("n_places", F.lit(0)) - F.greatest(F.coalesce(F.size("hits"), F.lit(0)), F.lit(0))).cast("long").alias("n_near"),
    )


def contaminated(found: DataFrame) -> Column:
    """A document counts as contaminated when phrases cover at least a twentieth of its words."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
