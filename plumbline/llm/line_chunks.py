"""Removal of runs of lines that other documents already contain.

Lines are cut into chunks where a rolling hash over the last line hashes says so, which depends on
the text nearby only: an inserted line moves no later boundary. Lines of `least_words` words or more
are chunks of their own. Chunks with two or more lines, or with one long line, are looked up first, so
long copies take few comparisons. A repeated run can be shorter than a chunk, and begin or end
inside one; so every two neighbouring lines that lie in no repeated chunk are looked up too. What is found
leads to the first document with it. There the text itself is compared, line by line, and a run goes if it
has `least_words` words or more that stand together in this earlier document.

So each passage stays once (in the document with the lowest key), a full copy loses all its lines, and greetings,
refrains and short pieces of code stay, as does what repeats within a document only. A line counts with the blank lines
after it, and white space at its end makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.quality import SPACE, let
from plumbline.operators.joins import materialize, small_side

ROLL = 2          # line hashes in the rolling window
DIVISOR = 3       # one boundary in so many lines on average
LEAST_WORDS = 40  # of a repeated run
BEYOND = 40       # lines compared before and after a piece
PART_ROWS = 1000  # copies of one chunk that are compared in one place


def _lines(text: Column) -> Column:
    """Lines with the blank lines after them; they join by newline to the text again."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _n_words(line: Column) -> Column:
    return F.size(F.filter(F.split(line, r"\s+"), lambda w: w != ""))


def chunks(text: Column, roll: int = ROLL, divisor: int = DIVISOR, long_line: int = LEAST_WORDS) -> Column:
    """The text as an array of (n_lines, body, first) chunks that join by newline to the text again.

    `first` is the place of the chunk's first line, blank lines not counted.
    """

    def cut(lines: Column) -> Column:
        rows = F.transform(lines, lambda x: F.struct(
            F.xxhash64(F.rtrim(x, F.lit(SPACE))).alias("hash"), (_n_words(x) >= long_line).alias("long")))

        def ends(r: Column) -> Column:
            def closes(i: Column) -> Column:
                rolled = F.xxhash64(*[F.coalesce(F.get(r, i - k)["hash"], F.lit(0)) for k in range(roll)])
                following = F.coalesce(F.get(r, i + 1)["long"], F.lit(True))
                return F.get(r, i)["long"] | following | (F.pmod(rolled, F.lit(divisor)) == 0)
            return F.filter(F.sequence(F.lit(0), F.size(r) - 1), closes)

        def bodies(e: Column) -> Column:
            def body(last: Column, k: Column) -> Column:
                first = F.when(k == 0, 0).otherwise(F.get(e, k - 1) + 1)
                joined = F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")
                return let(joined, lambda b: F.struct(
                    F.size(F.split(b, "\n")).alias("n_lines"), b.alias("body"), first.alias("first")))
            return F.transform(e, body)

        return let(let(rows, ends), bodies)

    return let(_lines(F.coalesce(text, F.lit(""))), cut)


def _in_parts(rows: DataFrame, firsts: DataFrame, on: str) -> DataFrame:
    """`rows` joined with `firsts`, which has one row per value of `on` and the number `_n` of rows to meet it.

    The rows of a frequent value meet in parts of about PART_ROWS, so no task gets all of them.
    """
    parts = F.ceil(F.col("_n") / PART_ROWS).cast("int")
    frequent = small_side(materialize(firsts.where(F.col("_n") > PART_ROWS).select(on, parts.alias("_parts"))))
    first = firsts.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_n")
    spread = F.pmod(F.xxhash64("_key", "_text_hash", "_first"), F.coalesce("_parts", F.lit(1))).cast("int")
    return rows.join(frequent, on, "left").withColumn("_part", spread).drop("_parts").join(first, [on, "_part"], "left").drop("_part")


def _looked_up(rows: DataFrame) -> DataFrame:
    """`rows` with `_source` and `_source_first`: document and line where the digest occurs first, if that is another one.

    Rows with a null digest have no equals.
    """
    place = F.struct(F.struct("_key", "_text_hash").alias("doc"), F.col("_first").alias("first"))
    twice = materialize(rows.where("_digest is not null").groupBy("_digest").agg(
        F.min(place).alias("_place"), F.count("*").alias("_n")).where("_n > 1"))
    other = ~F.col("_place.doc").eqNullSafe(F.struct("_key", "_text_hash"))
    return _in_parts(rows, twice, "_digest").select(
        *rows.columns, F.when(other, F.col("_place.doc")).alias("_source"), F.when(other, F.col("_place.first")).alias("_source_first"))


def _digest(lines: Column) -> Column:
    """128 bits over the lines, so that different lines don't meet in practice."""
    return F.struct(F.xxhash64(F.transform(lines, lambda x: x["a"])).alias("a"),
                    F.xxhash64(F.transform(lines, lambda x: x["b"])).alias("b"))


def repeated_spans(docs: DataFrame, key: str, text: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """(_key, _text_hash, _source, _first, _last, _shift): lines that may stand in the earlier document `_source`, `_shift` later.

    The text is read once; from then on lines are looked up by their digests.
    """
    def digests(body: Column) -> Column:
        return F.transform(_lines(body), lambda x: let(F.rtrim(x, F.lit(SPACE)), lambda line: F.struct(
            F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), _n_words(line).alias("words"))))

    parts = F.transform(chunks(F.col(text), long_line=least_words), lambda c: F.struct(c["first"].alias("_first"), digests(c["body"]).alias("_lines")))
    # Each chunk also carries the line after it, for the pair across the boundary.
    linked = let(parts, lambda p: F.transform(p, lambda c, k: F.struct(
        c["_first"].alias("_first"), c["_lines"].alias("_lines"), F.get(F.get(p, k + 1)["_lines"], F.lit(0)).alias("_next"))))
    cut = materialize(docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash"), F.inline(linked)))

    filled = F.filter("_lines", lambda x: x["words"] > 0)
    whole = (F.size(filled) > 1) | F.exists("_lines", lambda x: x["words"] >= least_words)
    found = materialize(_looked_up(cut.withColumn("_digest", F.when(whole, _digest(F.col("_lines"))))).drop("_digest"))

    size = F.size("_lines")
    row = F.when(F.col("_next").isNull(), F.col("_lines")).otherwise(F.array_append("_lines", F.col("_next")))
    # In a repeated chunk only the pair across its end is left to look up.
    start = F.when(F.col("_source").isNotNull(), size - 1).otherwise(0)
    pairs = let(row, lambda r: F.filter(
        F.transform(r, lambda x, i: F.struct((F.col("_first") + i).alias("_first"), F.slice(r, i + 1, 2).alias("_pair"), i.alias("i"))),
        lambda p: (p["i"] >= start) & (F.size(p["_pair"]) == 2) & F.forall(p["_pair"], lambda x: x["words"] > 0) & (
            p["_pair"][0]["a"] != p["_pair"][1]["a"])))  # a line that only repeats itself leads nowhere
    pairs = _looked_up(found.select("_key", "_text_hash", F.inline(pairs)).select(
        "_key", "_text_hash", "_first", _digest(F.col("_pair")).alias("_digest"), _words(F.col("_pair")).alias("_words"), F.lit(2).alias("_size")))
    columns = ["_key", "_text_hash", "_source", "_source_first", "_first", "_size", "_words"]
    pieces = found.withColumns({"_size": size, "_words": _words(F.col("_lines"))}).select(columns).union(pairs.select(columns))
    return _spans(pieces.where("_source is not null").distinct(), least_words)


def _spans(pieces: DataFrame, least_words: int) -> DataFrame:
    """What to compare, from the pieces of documents that occur earlier.

    Adjacent pieces form a stretch; one with fewer words than a run needs is left out. Parts of a passage can have occurred
    even earlier in third documents, so each document that a piece leads to is compared a little beyond that piece.
    """
    doc = ["_key", "_text_hash"]
    in_order = Window.partitionBy(*doc).orderBy("_first", "_size", "_source_first", "_source")
    reached = F.max(F.col("_first") + F.col("_size")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = pieces.withColumn("_new", F.coalesce(F.col("_first") > reached, F.lit(True)).cast("int")).withColumn(
        "_stretch", F.sum("_new").over(in_order))
    whole = Window.partitionBy(*doc, "_stretch")
    last = F.col("_first") + F.col("_size") - 1
    shift = F.col("_source_first") - F.col("_first")
    return stretches.select("*", F.min("_first").over(whole).alias("_from"), F.max(last).over(whole).alias("_to"),
                            F.sum("_words").over(whole).alias("_n_words")).where(F.col("_n_words") >= least_words).groupBy(
        *doc, "_stretch", "_from", "_to", "_source", shift.alias("_shift")).agg(
        F.min("_first").alias("_first"), F.max(last).alias("_last")).select(
        *doc, "_source", "_shift", F.greatest(F.col("_first") - BEYOND, "_from", -F.col("_shift")).alias("_first"),
        F.least(F.col("_last") + BEYOND, "_to").alias("_last"))


def _words(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"])


def _trimmed(lines: Column) -> Column:
    return F.transform(lines, lambda x: F.rtrim(x, F.lit(SPACE)))


def earlier_texts(docs: DataFrame, spans: DataFrame, key: str, text: str) -> DataFrame:
    """(_key, _text_hash, _theirs): per document the lines that earlier documents have in the place of its own from `first` on."""
    sources = spans.groupBy("_source").agg(F.count("*").alias("_n"))
    own = docs.select(F.struct(F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash")).alias("_source"), F.col(text).alias("_text"))
    texts = own.join(small_side(materialize(sources)), "_source").dropDuplicates(["_source"])
    theirs = F.slice(_lines(F.col("_text")), F.col("_first") + F.col("_shift") + 1, F.col("_last") - F.col("_first") + 1)
    return _in_parts(spans, texts, "_source").select("_key", "_text_hash", F.struct(
        F.col("_first").alias("first"), _trimmed(theirs).alias("lines")).alias("_theirs")).groupBy("_key", "_text_hash").agg(
        F.collect_list("_theirs").alias("_theirs"))


def _same_runs(own: Column, theirs: Column, least_words: int) -> Column:
    """Places of the lines in runs of `least_words` words that are equal to the earlier document's lines."""
    def runs(span: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.filter(F.sequence(F.lit(0), F.size(span["lines"])), lambda i: ~F.coalesce(
            F.get(span["lines"], i) == F.get(own, span["first"] + i), F.lit(False))))
        between = let(ends, lambda e: F.transform(F.slice(e, 1, F.size(e) - 1), lambda at, k: F.struct(
            (span["first"] + at + 1).alias("first"), (F.get(e, k + 1) - at - 1).alias("n"))))
        long = F.filter(between, lambda r: (r["n"] > 0) & (_n_words(F.array_join(F.slice(own, r["first"] + 1, r["n"]), "\n")) >= least_words))
        return F.flatten(F.transform(long, lambda r: F.sequence(r["first"], r["first"] + r["n"] - 1)))

    return F.array_distinct(F.flatten(F.transform(theirs, runs)))


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` with `text` less its repeated runs of lines, and `removed_lines` (long), in place of such a column.

    Null text stays null, and text without repeats stays as it is; a document made of repeats only
    gets empty text. Rows equal in key and text count as one document. All other columns stay.
    """
    spans = materialize(repeated_spans(docs, key, text, least_words))
    theirs = earlier_texts(docs, spans, key, text).hint("merge")
    whole = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_k"), F.xxhash64(text).alias("_t"), F.col(text).alias("_text"))
    joined = whole.join(theirs, F.col("_t").eqNullSafe(F.col("_text_hash")) & F.col("_k").eqNullSafe(F.col("_key")), "left")

    def rest(lines: Column) -> Column:
        def without(gone: Column) -> Column:
            stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
            return F.when(F.size(gone) > 0, F.struct(
                F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n").alias("text"),
                F.aggregate(gone, F.lit(0), lambda n, i: n + F.size(F.split(F.get(lines, i), "\n"))).alias("n")))
        return let(let(_trimmed(lines), lambda own: _same_runs(own, F.col("_theirs"), least_words)), without)

    cleaned = joined.withColumn("_rest", F.when(F.col("_theirs").isNotNull(), let(_lines(F.col("_text")), rest)))
    kept = [F.coalesce("_rest.text", "_text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*kept, F.coalesce("_rest.n", F.lit(0)).cast("long").alias("removed_lines"))
