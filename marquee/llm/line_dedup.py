"""Remove lines that repeat an earlier line of the corpus, or nearly do.

Exact copies are found by a hash of the line, however short it is.  Two longer lines are near copies when at most one word was inserted, deleted or replaced.  Such a
pair is found by its deletion neighbourhood: every line gives a key for itself and one for
each word left out, near copies share a key, and the earliest line of a key is a minimum,
so no pairs are formed however many copies there are.  Because one edit leaves the first or
the last half of a line as it was, only lines that share such a half give these keys.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.stages import discard, read_documents, stored

#: Shorter lines are an edit apart by chance, so only their exact copies go.
LEAST_WORDS = 5
#: A letter, with its marks, of a script that puts no spaces between words.  It is compared
#: like a word, and two of them are as long as one.
UNSPACED = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}&&[^\p{M}]]"
            r"[\p{M}\u30FC]*")
#: White space inside a line.
BLANKS = " \t\x0b\f\r"


def _tidy(text: Column) -> Column:
    """The text with the words of each line joined by single spaces.

    Most texts are so already; looking for what is not costs less than replacing it.
    """
    uneven = text.startswith(" ") | text.endswith(" ")
    for found in ("  ", " \n", "\n ", *BLANKS[1:]):
        uneven = uneven | text.contains(found)
    single = F.regexp_replace(text, f"[{BLANKS}]+", " ")
    return F.when(uneven, F.regexp_replace(single, "(?md)^ | $", "")).otherwise(text)


def _lines(documents: DataFrame) -> DataFrame:
    """The lines of each text with their number of words, and whether they are ``long``
    enough for near copies."""
    # The scripts without spaces begin at U+0E00; most texts have no character from there on.
    unspaced = (F.octet_length("text") > F.char_length("text")) & F.col("text").rlike(r"[^\x00-\u0DFF]")
    texts = documents.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_key"), unspaced.alias("unspaced"),
        F.when(unspaced, F.regexp_replace("text", UNSPACED, " $0 ")).otherwise(F.col("text")).alias("text"))
    rows = texts.select("doc_id", "text_key", "unspaced",
                        F.posexplode(F.split(_tidy(F.col("text")), "\n")).alias("line_no", "line"))
    # A space is one byte, so lengths in bytes count them without decoding the line.
    rows = rows.withColumn("words", F.when(F.col("line") == "", 0).otherwise(
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1))
    letters = F.when(F.col("unspaced"), F.regexp_count("line", F.lit(UNSPACED))).otherwise(0)
    return rows.withColumn("long", 2 * F.col("words") - letters >= 2 * LEAST_WORDS).drop("unspaced")


def _words(line: Column, count: Column) -> Column:
    """The first words of a line, or the last ones for a negative count."""
    return F.call_function("substring_index", line, F.lit(" "), count)


def _halves(line: Column, words: Column) -> Column:
    """Keys of the first and last words that one edit leaves alone, for a partner of as many
    words or of one more or less."""
    keys = []
    for size in (F.floor((words - 1) / 2), F.floor((words - 2) / 2)):
        size = size.cast("int")
        keys += [F.xxhash64(F.lit(0), size, _words(line, size)),
                 F.xxhash64(F.lit(1), size, _words(line, -size))]
    return F.array_distinct(F.array(*keys))


def _near_copies(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line_key, near): for distinct lines, the place of the earliest line one edit away."""
    halves = distinct.select("line_key", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high"))
              .where("low < high").select("half"))
    wanted = halves.join(shared, "half", "left_semi").select("line_key").distinct()
    places = distinct.join(wanted, "line_key", "left_semi").select("line_key", "place")
    texts = stored(
        _lines(documents).where("long")
        .select(F.struct("doc_id", "line_no").alias("place"), "line", "words", F.xxhash64("line").alias("line_key"))
        .join(places, ["line_key", "place"]).dropDuplicates(["line_key"]), "candidate-lines")

    # Hashes of the words with their places, and with the places they have after a deletion.
    word = texts.select("line_key", "place", "words", F.posexplode(F.split("line", " ")).alias("at", "word")).select(
        "line_key", "place", "words", "at", F.xxhash64("word", "at").alias("here"),
        F.xxhash64("word", F.col("at") - 1).alias("moved"))
    whole = Window.partitionBy("line_key")
    so_far = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word = word.select(
        "line_key", "place", "words", "at", "here", F.bit_xor("here").over(whole).alias("all_here"),
        F.bit_xor("here").over(so_far).alias("until"), F.bit_xor("moved").over(whole).alias("all_moved"),
        F.bit_xor("moved").over(so_far).alias("moved_until"))
    replaced = F.struct(F.lit("replaced").alias("kind"), F.xxhash64(
        F.lit(0), "words", "at", F.col("all_here").bitwiseXOR(F.col("here"))).alias("key"), "at")
    shorter = F.struct(F.lit("shorter").alias("kind"), F.xxhash64(
        F.lit(1), F.col("words") - 1, F.col("until").bitwiseXOR(F.col("here")).bitwiseXOR(
            F.col("all_moved")).bitwiseXOR(F.col("moved_until"))).alias("key"), "at")
    itself = F.struct(F.lit("itself").alias("kind"), F.xxhash64(F.lit(1), "words", "all_here").alias("key"),
                      F.lit(-1).alias("at"))
    variants = F.when(F.col("at") == 0, F.array(replaced, shorter, itself)).otherwise(F.array(replaced, shorter))
    keys = stored(word.select("line_key", "place", F.explode(variants).alias("v")).select("line_key", "place", "v.*"),
                  "deletion-keys")

    def earliest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct("place", "line_key", "at"))).alias(f"first_{kind}")

    firsts = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), earliest("replaced"), earliest("shorter"), earliest("itself")).where("n > 1")
    # A line one word shorter matches lines with a word left out, and the other way round.
    partner = (F.when(F.col("kind") == "replaced", F.col("first_replaced"))
               .when(F.col("kind") == "shorter", F.col("first_itself")).otherwise(F.col("first_shorter")))
    found = (keys.join(firsts, "key").select("line_key", "place", "at", partner.alias("p"))
             .where("p.place < place").select("line_key", F.greatest("at", "p.at").alias("at"),
                                              F.col("p.place").alias("near"), F.col("p.line_key").alias("near_key")))
    near = stored(_one_edit_apart(found, texts.select("line_key", "line", "words")), "near-lines")
    discard(texts, keys)
    return near


def _one_edit_apart(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the matches whose words agree before and after the edited one."""
    other = texts.select(F.col("line_key").alias("near_key"), F.col("line").alias("other"), F.col("words").alias("others"))
    after = F.greatest("words", "others") - F.col("at") - 1
    same = [_words(F.col("line"), n) == _words(F.col("other"), n) for n in (F.col("at"), -after)]
    return (found.join(texts, "line_key").join(other, "near_key")
            .where((F.abs(F.col("words") - F.col("others")) <= 1) & same[0] & same[1])
            .groupBy("line_key").agg(F.min("near").alias("near")))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with copies and near copies of earlier lines taken out of ``text``, and
    ``lines`` and ``lines_removed`` in front.

    Lines are ordered by ``doc_id`` and their place in the text.  A line goes when an
    earlier one has the same words, or, from ``LEAST_WORDS`` words on, all but one word
    inserted, deleted or replaced; lines are judged on the input, not on what is left.  In
    scripts without spaces each letter is compared like a word.  Blank lines stay.  A null text stays null and an empty one empty.  Rows that repeat both id
    and text are judged alike, and an empty table gives no rows.  Columns other than
    ``doc_id`` and ``text`` pass through under their own names.
    """
    lines = stored(_lines(documents).select(
        "doc_id", "text_key", "line_no", F.when(F.col("words") > 0, F.xxhash64("line")).alias("line_key"),
        F.when(F.col("long"), _halves(F.col("line"), F.col("words"))).alias("halves")), "lines")
    distinct = stored(
        lines.where("line_key IS NOT NULL").groupBy("line_key", "halves")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("place"), F.count(F.lit(1)).alias("n")), "distinct-lines")
    near = _near_copies(documents, distinct)
    repeated = (distinct.join(near, "line_key", "left").where("n > 1 OR near IS NOT NULL")
                .select("line_key", F.least("place", F.coalesce("near", "place")).alias("kept")))
    judged = lines.select("doc_id", "text_key", "line_no", "line_key").join(repeated, "line_key", "left").select(
        "doc_id", "text_key", F.struct("line_no", F.coalesce(
            F.struct("doc_id", "line_no") != F.col("kept"), F.lit(False)).alias("gone")).alias("line"))
    flags = (judged.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
             .agg(F.max("line.gone").alias("any_gone"), F.sort_array(F.collect_set("line")).alias("_flags"))
             .where("any_gone").drop("any_gone"))
    joined = documents.select(F.struct("*").alias("d"), F.xxhash64("text").alias("_text")).join(
        flags, F.col("d.doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda line, i: ~F.get("_flags", i)["gone"]), "\n")
    text = F.when(F.col("_flags").isNull(), F.col("d.text")).otherwise(kept)
    return joined.select(
        F.coalesce(F.size(F.split("d.text", "\n")), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.size(F.filter("_flags", lambda x: x["gone"])), F.lit(0)).cast("long").alias("lines_removed"),
        *((text if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in documents.columns))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of what is left."""
    left = remove_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", "lines", "lines_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
