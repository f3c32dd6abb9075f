"""Main text of web pages, without the boilerplate that pages of a host share.

Markup that names its purpose decides first: what stands in an article or main element
is the text, and menus, footers, adverts, forms and comments are not. Pages without
such an element are settled by their host's other pages. The token streams of all pages
of a host form one suffix array, in which long runs found on distinct pages lie next to
each other; tokens in such runs are boilerplate, and unique runs stay.

The array is kept as a distributed table. Only whether two suffixes share ``RUN_TOKENS``
tokens matters, so suffixes are cut there and equal ones brought together by grouping,
which adds up partial results and so has no trouble with a host of any size.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

RUN_TOKENS = 8
# Elements that never hold article text, and elements that are the article.
OTHER_TAGS = frozenset(
    "head script style noscript template nav footer aside form iframe object svg button select textarea dialog".split()
)
MAIN_TAGS = frozenset(("article", "main"))
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split()
)
# Words in a class or id that name something other than the article.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|"
    r"nav|navbar|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Elements whose names describe the page or the article as a whole.
WHOLE_TAGS = MAIN_TAGS | {"html", "body"}
# NAMED is other by its class or id alone; an article in it is WRAPPED, and is the text
# if the page has none elsewhere.
WRAPPED, NAMED, MAIN, LOOSE, OTHER = 4, 3, 2, 1, 0


class PageText(HTMLParser):
    """Collects text blocks with the part of the page they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.part = LOOSE
        self.words: list[str] = []
        self.blocks: list[tuple[int, str]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.part, text))
        self.words = []

    def leave(self, place: int) -> None:
        self.part = self.open[place][1]
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.words.append("" if tag == "wbr" else " ")
            return
        if tag not in INLINE_TAGS:
            self.end_block()
            # A new block ends an open paragraph.
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] == "p":
                    self.leave(place)
                    break
                if self.open[place][0] not in INLINE_TAGS:
                    break
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        part = self.part
        if tag in OTHER_TAGS or (tag == "header" and part not in (MAIN, WRAPPED)):
            part = OTHER
        elif tag not in WHOLE_TAGS and OTHER_NAMES.search(names):
            part = OTHER if part == OTHER else NAMED
        elif part in (LOOSE, NAMED) and (tag in MAIN_TAGS or "main" in names.split()):
            part = MAIN if part == LOOSE else WRAPPED
        if part != self.part:
            self.end_block()
        self.open.append((tag, self.part))
        self.part = part

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                if tag not in INLINE_TAGS or self.open[place][1] != self.part:
                    self.end_block()
                self.leave(place)
                return

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def page_text(html: str | None) -> tuple[str | None, str, str]:
    """Article text (null without such an element), and all words outside of it: those
    in unnamed parts, and those in parts that are boilerplate by name."""
    page = PageText()
    page.feed(html if isinstance(html, str) else "")
    page.close()
    page.end_block()
    main = MAIN if any(p == MAIN for p, _ in page.blocks) else WRAPPED

    def words(*parts: int) -> str:
        return " ".join(text for p, text in page.blocks if p in parts)

    return words(main) or None, words(LOOSE), words(*{OTHER, NAMED, WRAPPED} - {main})


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the main text of every whole page.

    Null or empty pages have an empty text. A page without a host shares one with all
    such pages. Repeated rows count as one page, and so do pages of a host with the same
    text outside of named parts, so they are no boilerplate to each other. Input columns named ``text`` are replaced.
    """

    @F.pandas_udf("main string, loose string, other string")
    def parse(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_text(p) for p in pages], columns=["main", "loose", "other"])

    kept = [c for c in pages.columns if c != html and c.lower() != "text"]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\w+://([^/:?#]+)", 1)), F.lit(""))
    parsed = materialize(
        pages.select(
            F.struct(*kept).alias("row"),
            host.alias("host"),
            F.xxhash64(F.col(url), F.col(html)).alias("page"),
            parse(html).alias("found"),
        ),
        "page_text",
    )
    # Copies of one text under several addresses are one page, or they would erase each other.
    copied = F.col("found.main").isNull() & (F.col("found.loose") != "")
    parsed = parsed.withColumn("page", F.when(copied, F.xxhash64("host", "found.loose")).otherwise(F.col("page")))
    streams = parsed.select(
        "host",
        "page",
        F.col("found.main").isNull().alias("open"),
        F.posexplode(F.array("found.loose", "found.other")).alias("part", "words"),
    ).withColumn("tokens", F.split("words", " "))
    # Every suffix of a page's stream, cut to the length that makes a run long.
    suffixes = streams.where(F.size("tokens") >= RUN_TOKENS).select(
        "host",
        "page",
        "open",
        "part",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.size("tokens") - RUN_TOKENS + 1),
                lambda i: F.xxhash64(F.slice("tokens", i, RUN_TOKENS)),
            )
        ).alias("at", "suffix"),
    )
    shared = suffixes.groupBy("host", "suffix").agg(F.min("page").alias("a"), F.max("page").alias("b"))
    shared = materialize(shared.where("a <> b").select("host", "suffix"), "shared_runs")
    starts = suffixes.where("open and part = 0").join(shared, ["host", "suffix"]).select("page", "at").distinct()
    covered = starts.groupBy("page").agg(F.collect_set("at").alias("starts"))
    named = parsed.where("found.main is not null").withColumn("text", F.col("found.main"))
    unnamed = parsed.where("found.main is null").join(covered, "page", "left")
    starts_here = F.coalesce("starts", F.array().cast("array<int>"))
    unique = F.filter(
        F.split("found.loose", " "),
        lambda token, i: ~F.arrays_overlap(starts_here, F.sequence(i - RUN_TOKENS + 1, i)),
    )
    settled = named.select("row", "text").unionByName(unnamed.select("row", F.array_join(unique, " ").alias("text")))
    return settled.select(*[F.col("row").getField(c).alias(c) for c in kept], "text")
