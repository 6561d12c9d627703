"""Main text of web pages: markup tells the article, a host's suffix arrays tell repeated text."""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailypulse.llm.common import read_table, saved, text_slices
from dailypulse.sources.store import checkpoint_dir

#: Runs of at least this many words that stand on two pages of a host are boilerplate.
RUN_WORDS = 6
#: Pages whose words are sorted together; their runs are then matched with those of all others.
ARRAY_PAGES = 1000
#: A block that stands in this share of a host's articles, and in this many at least, is a notice.
NOTICE_SHARE = 0.9
NOTICE_ARTICLES = 10

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|iframe|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = set("a abbr b bdi bdo br cite code em font i img kbd mark q s small span strong sub sup time u wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
#: Elements whose end tag may be left out, and those whose start ends them. Any block ends a ``p``.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=\s*[\"']?[^\"'>]*(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?"
    r"|consent|cookies?|footer|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar"
    r"|social(?![-_](?!bar|buttons?|icons?|links?|media|shar))|sponsor\w*|subscribe)(?![a-z])",
    re.I,
)


@dataclass
class Page:
    """Text blocks of a page: of its article, of known boilerplate, and those that may be either."""

    article: list[str] = field(default_factory=list)
    boilerplate: list[str] = field(default_factory=list)
    unclear: list[str] = field(default_factory=list)
    has_article: bool = False


def read_page(source: str) -> Page:
    """Split a page into blocks with decoded references and single spaces."""
    page = Page()
    open_tags: list[tuple[str, str]] = []  # block elements, each with the kind of text inside it
    depth: Counter[str] = Counter()  # open elements by tag
    kind = "unclear"
    text: list[str] = []

    def end_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            getattr(page, kind).append(block)

    def close() -> str:
        tag, _ = open_tags.pop()
        depth[tag] -= 1
        return tag

    at = 0
    for found in MARKUP.finditer(source):
        text.append(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if not tag:
            continue
        end_block()
        if tag in VOID:
            continue
        if found["close"]:
            if depth[tag]:
                while close() != tag:
                    pass
            kind = open_tags[-1][1] if open_tags else "unclear"
            continue
        while open_tags and (open_tags[-1][0] == "p" or tag in ENDED_BY.get(open_tags[-1][0], ())):
            close()
        kind = open_tags[-1][1] if open_tags else "unclear"
        if tag in BOILERPLATE_TAGS or BOILERPLATE_NAMES.search(found["attributes"]):
            kind = "boilerplate"
        elif tag == "header" and kind != "article":
            kind = "boilerplate"
        elif tag in ("article", "main") and kind != "boilerplate":
            kind = "article"
            page.has_article = True
        open_tags.append((tag, kind))
        depth[tag] += 1
    text.append(source[at:])
    end_block()
    return page


def suffix_array(
    words: np.ndarray, length: int, left: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``length`` words or more, and each one's rank.

    Suffixes that agree on these words share a rank. Ranks of twice as many words come from
    pairs of ranks. With ``left``, each suffix ends after so many words.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank, kind="stable")
    known = 1
    while known < length:
        step = min(known, length - known)
        after = np.append(rank[step:], np.full(min(step, len(rank)), -1))
        if left is not None:
            after[left <= step] = -1
        pair = rank * (len(rank) + 1) + after + 1
        order = np.argsort(pair)
        changed = np.append(False, np.diff(pair[order]) != 0)
        settled = rank.max(initial=0) == changed.sum()  # more words tell no more suffixes apart
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changed)
        if settled:
            break
        known += step
    return order, rank


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def word_runs(host: str, pages: list[dict]) -> Iterator[tuple[bytes, bytes, bytes, list[dict]]]:
    """Each run of ``RUN_WORDS`` words on different pages of a host, found in their suffix array.

    Gives the run's digest, the least and the greatest digest of a page with it, and its places on
    pages without an article.
    """
    numbers: dict[str, int] = {}
    words: list[str] = []
    stream: list[int] = []
    begins = [0]
    for i, page in enumerate(pages):
        own = [w for block in (*page["unclear"], *page["boilerplate"]) for w in block.split()]
        words += [*own, ""]
        stream += [numbers.setdefault(word, len(numbers)) for word in own]
        stream.append(-1 - i)  # no run passes the end of a page
        begins.append(len(stream))
    order, rank = suffix_array(np.array(stream), RUN_WORDS)
    owner = np.repeat(np.arange(len(pages)), np.diff(begins))
    order = order[order + RUN_WORDS < np.array(begins)[owner[order] + 1]]
    for places in np.split(order, np.flatnonzero(np.diff(rank[order])) + 1) if len(order) else ():
        at = places[0]
        on = [(pages[i], p - begins[i]) for i, p in zip(owner[places].tolist(), places.tolist(), strict=True)]
        digests = [page["page"] for page, _ in on]
        yield (
            _digest(" ".join([host, *words[at : at + RUN_WORDS]])),
            min(digests),
            max(digests),
            [{"page": page["page"], "at": p} for page, p in on if page["plain"]],
        )


def equal_blocks(blocks: list[str]) -> list[int]:
    """A number for each block, the same for blocks of equal words, from the array of their suffixes."""
    words = pc.split_pattern(pa.array(blocks, pa.string()), " ")
    sizes = pc.list_value_length(words).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    stream = words.flatten().dictionary_encode().indices.to_numpy()
    left = np.repeat(ends, sizes) - np.arange(len(stream))
    _, rank = suffix_array(stream, int(sizes.max()), left)
    return rank[ends - sizes].tolist()


def article_blocks(hosts: list[str], texts: list[str]) -> set[tuple[str, bytes, bytes]]:
    """Host, headline and block for the blocks of ``RUN_WORDS`` words or more in these articles.

    The headline is an article's first block. An empty block stands for the article itself.
    """
    articles = [(host, text.split("\n\n")) for host, text in zip(hosts, texts, strict=True) if text]
    if not articles:
        return set()
    blocks = [block for _, own in articles for block in own]
    numbers = equal_blocks(blocks)
    different = dict(zip(numbers, blocks, strict=True))
    digests = {n: hashlib.md5(block.encode()).digest() for n, block in different.items()}
    long = {n for n, block in different.items() if block.count(" ") >= RUN_WORDS - 1}
    found, at = set(), 0
    for host, own in articles:
        headline = digests[numbers[at]]
        found.add((host, headline, b""))
        found.update((host, headline, digests[n]) for n in numbers[at : at + len(own)] if n in long)
        at += len(own)
    return found


def without_runs(blocks: list[str], starts: list[int]) -> str:
    """The blocks' words that no run from one of these places covers."""
    covered = {at + i for at in starts for i in range(RUN_WORDS)}
    kept, at = [], 0
    for block in blocks:
        words = block.split()
        own = [w for i, w in enumerate(words, at) if i not in covered]
        at += len(words)
        if own:
            kept.append(" ".join(own))
    return "\n\n".join(kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and its length ``n_chars`` for every row of page_id, url and html.

    Blocks inside ``article`` or ``main`` are the text, without the menus, forms, adverts and the
    like inside. Articles may share passages, but a block that nearly all articles of a host have is
    a notice and left out. Articles with the same headline count as one there, so versions of an
    article keep their text. On pages without such an element, what markup doesn't tell is the text,
    less the runs of words that also stand on other pages of the host.
    Pages of a host with equal blocks count as one, so a page found twice keeps its text.
    Null pages and pages without text give an empty text; rows that repeat are returned as often.

    The blocks are written to the session's checkpoint folder once. All articles are searched for
    equal blocks, and hosts that have a page without an article for runs. Both are then matched over
    all pages of the host.
    """
    kinds = ("article", "boilerplate", "unclear")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            read = [read_page(source or "") for source in part.column("html").to_pylist()]
            hosts = part.column("host").to_pylist()
            digests = [
                _digest("\f".join([host, *("\n".join(getattr(p, k)) for k in kinds)]))
                for host, p in zip(hosts, read, strict=True)
            ]
            texts = ["\n\n".join(p.article) if p.has_article else None for p in read]
            columns = [part.column(name) for name in ("page_id", "url", "host")]
            columns += [pa.array(digests, pa.binary()), pa.array(texts, pa.string())]
            columns += [pa.array([getattr(p, k) for p in read], pa.list_(pa.string())) for k in kinds[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "page", "text", *kinds[1:]])

    def in_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = article_blocks(part.column("host").to_pylist(), part.column("text").to_pylist())
            if found:
                columns = zip(*found, strict=True)
                types = (pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["host", "headline", "block"],
                )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("page", pa.binary()), ("at", pa.int32())])
        types = [pa.binary()] * 3 + [pa.list_(place)]
        for batch in batches:
            for low in range(0, batch.num_rows, ARRAY_PAGES):
                different = {p["page"]: p for p in batch.slice(low, ARRAY_PAGES).to_pylist()}
                by_host = groupby(sorted(different.values(), key=lambda p: p["host"]), lambda p: p["host"])
                found = [run for host, group in by_host for run in word_runs(host, list(group))]
                if found:
                    columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        ["run", "low", "high", "places"],
                    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("unclear").to_pylist(), batch.column("starts").to_pylist(), strict=True)
            texts = [without_runs(blocks, starts or []) for blocks, starts in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    spark = pages.sparkSession
    folder = f"{checkpoint_dir(spark)}/pages-{uuid.uuid4().hex}"
    frequent = f"{checkpoint_dir(spark)}/page-blocks-{uuid.uuid4().hex}"
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1))
    blocks = "text string, boilerplate array<string>, unclear array<string>"
    (
        pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
        .mapInArrow(parse, f"page_id long, url string, host string, page binary, {blocks}")
        .write.parquet(folder)
    )
    read = spark.read.parquet(folder)
    articles = read.where("text is not null").select("page_id", "url", "host", "text")
    (
        articles.select("host", "text")
        .mapInArrow(in_articles, "host string, headline binary, block binary")
        .groupBy("host", "block")
        .agg(F.count_distinct("headline").alias("articles"))
        .where(F.col("articles") >= NOTICE_ARTICLES)
        .write.parquet(frequent)
    )
    # The empty block counts all articles of a host, so no other count is higher.
    notices = (
        spark.read.parquet(frequent)
        .withColumn("all", F.max("articles").over(Window.partitionBy("host")))
        .where((F.col("articles") >= NOTICE_SHARE * F.col("all")) & (F.length("block") > 0))
        .groupBy("host")
        .agg(F.collect_set("block").alias("notices"))
    )
    own = F.filter(
        F.split("text", "\n\n"), lambda block: ~F.array_contains("notices", F.unhex(F.md5(block)))
    )
    text = F.when(F.isnull("notices"), F.col("text")).otherwise(F.array_join(own, "\n\n"))
    marked = articles.join(notices, "host", "left").select("page_id", "url", text.alias("text"))
    plain = read.where("text is null")
    searched = plain.where("size(unclear) > 0").select("host").distinct()
    found = saved(
        read.select("host", "page", F.isnull("text").alias("plain"), "boilerplate", "unclear")
        .join(searched, "host", "left_semi")
        .mapInArrow(runs, "run binary, low binary, high binary, places array<struct<page binary, at int>>")
    )
    # The pages of a run are compared by their extremes, so a menu's run never gathers all of them.
    shared = (
        found.groupBy("run").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    )
    starts = (
        found.where("size(places) > 0")
        .join(shared.select("run"), "run")
        .select(F.inline("places"))
        .groupBy("page")
        .agg(F.collect_set("at").alias("starts"))
    )
    rest = (
        plain.join(starts, "page", "left")
        .select("page_id", "url", "unclear", "starts")
        .mapInArrow(cut, "page_id long, url string, text string")
    )
    return marked.unionByName(rest).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return main_texts(read_table(spark, data_dir, "pages"))
