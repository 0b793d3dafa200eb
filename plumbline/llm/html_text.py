"""Main text of web pages: what their markup marks as text, less what a host prints on most of its pages.

The markup gives each page's candidate text: its articles, or all text of a page without one, less nested menus,
forms, adverts and the like. Then the pages of a host are compared. Their texts form one stream of suffixes; suffixes that
agree in their first SPAN words are neighbours in the sorted suffix array, so grouping by these words finds
every string that pages share, however many pages the host has. A string on at least half of them is
boilerplate of the host; the words that no such string covers stay.

Most hosts share no such string, so first only one bit for each suffix's hash is compared, in windows of pages. A string on half
of a host's pages is on half of those in some window, and so is its bit: no host with such a string is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.decontamination import ngram_codes
from plumbline.llm.quality import let
from plumbline.llm.url_rules import host
from plumbline.llm.words import WordTable, groups
from plumbline.operators.joins import materialize, small_side

SPAN = 6          # words
WINDOW = 1000     # pages of a host whose bits one task counts at once
BITS = 8192       # of a page
SHARE = 0.5       # of a host's pages that a string of the host is on
LEAST_PAGES = 10  # that it is on at least
COPY = 0.9        # share of a page's words in such strings from which the page is a copy of others
# A tag whose quotes don't close before the end of the page ends at the next angle bracket.
UNQUOTED = r"""(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))"""
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*+"|'[^']*+')*+)>|""" + UNQUOTED, re.S)
BROKEN_MARKUP = re.compile(r"<(?:!--.*?(?:-->|\Z)|()()()" + UNQUOTED, re.S)
MOST_BROKEN = 20  # tags after which quotes count no longer, since each costs a look at the rest of the page
# Elements whose content is no text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math object select".split())
BOILERPLATE = frozenset("nav header footer aside form button dialog menu".split())
ARTICLE = frozenset("article main".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark an element as boilerplate.
MARKED = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation "
                  "newsletter notice notices notification popup promo promoted promotion related replies search share sharing "
                  "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())


_words = WordTable(lambda words: [xxhash.xxh64_digest(w) for w in words])


def _is_marked(attributes: str) -> bool:
    return any(MARKS.intersection("".join(m).lower().split()) for m in MARKED.findall(attributes))


def candidate_text(html: str) -> str:
    """Text of the page's articles, or of the whole page without any, less what the markup sets apart.

    White space and block borders become one space; inline elements don't split words. An element
    that is never closed ends with its parent; markup that breaks off at the end is dropped. An article is
    main text also in a marked wrapper or a form, and a form right in the body holds the whole page.
    """
    inside: list[str] = []
    outside: list[str] = []
    # name, boilerplate, whether an article ends that, article: of the element and all around it
    stack: list[tuple[str, bool, bool, bool]] = []
    opened: Counter[str] = Counter()
    boilerplate = wrapped = article = has_article = False
    at = broken = 0

    def add(text: str) -> None:
        if not boilerplate:
            (inside if article else outside).append(text)

    def push(name: str) -> None:
        stack.append((name, boilerplate, wrapped, article))
        opened[name] += 1

    while at < len(html):
        tag = (MARKUP if broken < MOST_BROKEN else BROKEN_MARKUP).search(html, at)
        if tag is None:
            add(unescape(html[at:]))
            break
        if tag.start() > at:
            add(unescape(html[at:tag.start()]))
        at = tag.end()
        broken += bool(tag[5])
        closing, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            # A border outside all text too, so that text before and after boilerplate stays apart.
            inside.append(" ")
            outside.append(" ")
        if closing:
            while opened[name] and stack:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            boilerplate, wrapped, article = stack[-1][1:] if stack else (False, False, False)
        elif name in RAW and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name in VOID or attributes.endswith("/"):
            continue
        elif name in INLINE or name == "p":
            if attributes and _is_marked(attributes):
                boilerplate = True
                push(name)
        else:
            if name in ARTICLE and wrapped and not article:
                boilerplate = wrapped = False
            marked = name not in ("html", "body") and bool(attributes) and _is_marked(attributes)
            holds_page = name == "form" and all(e[0] in ("html", "body") for e in stack)
            if name in BOILERPLATE and name != "form":
                boilerplate, wrapped = True, False
            elif marked or name == "form" and not holds_page:
                wrapped = wrapped or not boilerplate
                boilerplate = True
            if name in ARTICLE and not boilerplate:
                article = has_article = True
            push(name)
    return " ".join("".join(inside if has_article else outside).split())


def _candidates(pages: DataFrame, key: str, url: str, html: str, span: int) -> DataFrame:
    """(_key, url, text, bits): the candidate text and the bits of all its suffixes; null for texts without any."""
    kind = pages.schema[key].dataType.simpleString()

    def bits(words: np.ndarray) -> bytes | None:
        suffixes = ngram_codes(words, span)
        found = np.zeros(BITS, bool)
        found[suffixes % BITS] = True
        return np.packbits(found).tobytes() if len(suffixes) else None

    def task(batches):
        for batch in batches:
            texts = [candidate_text(h or "") for h in batch.column(2).to_pylist()]
            marks = [bits(np.frombuffer(words, "i8")) for part in groups(texts) for words in _words.texts(t.split() for t in texts[part])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(marks, pa.binary())],
                ["_key", "url", "text", "bits"])

    return pages.select(F.col(key).alias("_key"), F.col(url).cast("string").alias("url"), F.col(html).alias("html")).mapInArrow(
        task, f"_key {kind}, url string, text string, bits binary")


def _suffixes(text: Column, span: int) -> Column:
    """Hash of the first `span` words from every word on; texts with fewer words have none."""
    return let(F.split(text, " "), lambda words: F.when(F.size(words) >= span, F.transform(
        F.sequence(F.lit(1), F.size(words) - span + 1), lambda i: F.xxhash64(F.slice(words, i, span)))).otherwise(
        F.array().cast("array<bigint>")))


def shared_strings(suffixes: DataFrame, least_pages: int, share: float) -> DataFrame:
    """(host, suffix): strings on `least_pages` and on a `share` of the host's pages, from rows (host, page, suffixes).

    Rows with the same `page` count as one.
    """
    pages = materialize(suffixes.groupBy("host", "page").agg(F.min("suffixes").alias("suffixes")))
    per_host = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    found = pages.join(small_side(per_host), "host").select("host", "pages", F.explode("suffixes").alias("suffix"))
    return found.groupBy("host", "suffix", "pages").agg(F.count("*").alias("n")).where(
        F.col("n") >= F.greatest(F.lit(least_pages), share * F.col("pages"))).select("host", "suffix")


def hosts_to_compare(bits: DataFrame, least_pages: int, share: float, window: int) -> DataFrame:
    """(host): those that may have a string on `least_pages` and a `share` of their pages, from rows (host, page, bits).

    Rows with the same `page` count as one.
    """
    pages = materialize(bits.groupBy("host", "page").agg(F.min("bits").alias("bits")), codec="zstd")
    per_host = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)

    def common(rows: pa.Table) -> pa.Table:
        counts = np.zeros(BITS, int)
        for page in rows["bits"]:
            counts += np.unpackbits(np.frombuffer(page.as_buffer(), "u1"))
        whole = rows["pages"][0].as_py() <= window
        least = max(share * len(rows), least_pages if whole else 0)
        return rows.select(["host"]).slice(0, int(counts.max() >= least))

    # A host with no more pages than a window has them all in one.
    place = F.pmod("page", F.ceil(F.col("pages") / window)).alias("window")
    return pages.join(small_side(per_host), "host").select("host", "pages", "bits", place).groupBy("host", "window").applyInArrow(
        common, "host long").distinct()


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", span: int = SPAN,
              window: int = WINDOW, least_pages: int = LEAST_PAGES, share: float = SHARE) -> DataFrame:
    """Key, url, text and n_chars (code points) of every page.

    Null or empty html gives empty text. Copies of a page count as one when pages are compared, and a page that
    consists of shared strings, as near copies do, keeps its text. So copied pages and articles stay whole.
    Pages without a host are compared with each other. Further columns are ignored.
    """
    texts = materialize(_candidates(pages, key, url, html, span), codec="zstd")
    name = F.xxhash64(host(F.col("url")))
    page = F.xxhash64("text").alias("page")
    marked = texts.where(F.col("bits").isNotNull())
    alike = materialize(hosts_to_compare(marked.select(name.alias("host"), page, "bits"), least_pages, share, window))

    compared = marked.select("_key", page, name.alias("host"), _suffixes(F.col("text"), span).alias("suffixes")).join(
        small_side(alike), "host", "left_semi")
    distinct = compared.select("host", "page", F.array_distinct("suffixes").alias("suffixes"))
    shared = materialize(shared_strings(distinct, least_pages, share))
    starts = compared.select("_key", "host", "page", F.posexplode("suffixes").alias("start", "suffix"))
    covered = materialize(starts.join(small_side(shared), ["host", "suffix"]).groupBy("_key", "host", "page").agg(
        F.collect_set("start").alias("starts"))).select(F.col("_key").alias("_k"), F.col("host").alias("_h"), F.col("page").alias("_t"), "starts")

    def unique(words: Column) -> Column:
        boilerplate = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + span - 1))))
        left = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), boilerplate)
        return F.when(F.size(left) >= (1 - COPY) * F.size(words), F.array_join(F.transform(left, lambda i: F.get(words, i)), " "))

    same = F.col("_key").eqNullSafe(F.col("_k")) & (name == F.col("_h")) & (F.xxhash64("text") == F.col("_t"))
    cleaned = F.when(F.col("starts").isNotNull(), let(F.split("text", " "), unique))
    return texts.join(small_side(covered), same, "left").withColumn("text", F.coalesce(cleaned, F.col("text"))).select(
        F.col("_key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
