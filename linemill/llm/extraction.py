"""Main text of web pages, from container paths that a host's pages agree on.

Each page names the containers that could hold its article and how much running text
they have. A path is made of tags and classes with numbers taken out, so pages of one
template name the same path. Spark adds the scores up per host and path; a path counts if
it holds the article better than the containers around it do on the same pages, whatever
the host's other templates are like. Every page is then read again at the best such path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.frames import checkpointed
from linemill.operators.joins import sized_join
from linemill.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAMING = frozenset("class id role itemprop".split())
SPACE = re.compile(r"\s+")

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg object canvas".split())
#: Raw elements that may be closed in their own tag or left open; what follows is page again.
OPEN_RAW = frozenset("canvas noscript object svg template".split())
CONTAINERS = frozenset("article body center div main section td".split())
#: Parts of a page that are no article, by tag and by the words of class, id or role.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notification paywall popup promo promoted promotion recommended related reply replies respond
    search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar topbar widget""".split())
#: Names such as has-sidebar describe what a container stands beside.
RELATIONS = frozenset("has no with without".split())
WHOLE = frozenset("html body main".split())
ARTICLES = frozenset("article main".split())
#: Pages that must have a path before the host vouches for it; on smaller hosts, all pages.
SUPPORT = 3
#: Tags that an opening tag closes when they are still open.
CLOSED_BY = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
             "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
SCOPES = frozenset("article aside body div dl footer form header main nav ol section table td ul".split())


class Block:
    """Text between two block borders, with the containers it stands in."""

    __slots__ = ("text", "linked", "holders", "aside", "spared")

    def __init__(self, text: str, linked: int, holders: tuple, aside: int, spared: bool):
        self.text, self.linked, self.holders, self.aside, self.spared = text, linked, holders, aside, spared


def path_step(tag: str, attributes: str) -> tuple[str, bool]:
    """A tag with its classes, numbers taken out, and whether it marks no article.

    Articles carry the names of their topics, and inline elements stand in running text:
    they are only left out for a name made of such words alone, like social-share.
    """
    names, marked = [], False
    strict = tag in ARTICLES or tag not in BLOCKS
    for match in ATTRIBUTE.finditer(attributes) if attributes else ():
        name, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if name == "hidden":
            marked = True
        elif name in NAMING:
            if name == "class":
                names += sorted({re.sub(r"\d+", "#", x) for x in value.lower().split()})
            for x in value.split():
                own = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", x).lower())) - {""}
                marked |= own <= ASIDE_WORDS and bool(own) if strict else own.isdisjoint(RELATIONS) and not own.isdisjoint(ASIDE_WORDS)
    return ".".join([tag, *names]), tag in ASIDE_TAGS or tag not in WHOLE and marked


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order. ``aside`` counts the open elements that are no
    article; ``holders`` are the paths of the containers around it, the page being "".

    Where every article stands inside elements that only their names leave out, the names
    mislead, and the articles' blocks count after all."""
    out: list[Block] = []
    stack: list[tuple[str, bool, int, int]] = []  # tag, whether a container, aside, muted
    holders: tuple = ("",)
    path, parts, linked = [], [], 0
    aside = links = at = muted = articles = asides = 0

    def flush() -> None:
        nonlocal parts, linked
        if parts:
            text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                out.append(Block(text, linked, holders, aside, articles > 0 and not asides))
        parts, linked = [], 0

    def close() -> str:
        nonlocal holders, aside, links, muted, articles, asides
        tag, holder, was_aside, was_muted = stack.pop()
        path.pop()
        aside -= was_aside
        muted -= was_muted
        links -= tag == "a"
        articles -= tag in ARTICLES
        asides -= tag in ASIDE_TAGS
        if holder:
            holders = holders[:-1]
        return tag

    while match := TAG.search(page, at):
        text = page[at:match.start()]
        if text and not muted:
            parts.append(text)
            linked += len(text) if links else 0
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if match[1]:
            if any(open_tag == tag for open_tag, *_ in stack):
                while close() != tag:
                    pass
            continue
        if tag in RAW:
            if tag == "svg" and match[3].endswith("/"):
                continue
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else at if tag in OPEN_RAW else len(page)
            continue
        if tag in VOID:
            continue
        closes = CLOSED_BY.get(tag)
        if closes:
            depth = len(stack)
            while depth and stack[depth - 1][0] not in SCOPES - closes:
                depth -= 1
            if any(t in closes for t, *_ in stack[depth:]):
                while stack[depth:] and any(t in closes for t, *_ in stack[depth:]):
                    close()
        step, is_aside = path_step(tag, match[3])
        path.append(step)
        if tag in CONTAINERS:
            holders = (*holders, ">".join(p for p in path if p.partition(".")[0] in SCOPES))
        inline = is_aside and tag not in BLOCKS  # its text goes, the block around it stays whole
        stack.append((tag, tag in CONTAINERS, is_aside and not inline, inline))
        aside += is_aside and not inline
        muted += inline
        links += tag == "a"
        articles += tag in ARTICLES
        asides += tag in ASIDE_TAGS
    if at < len(page) and not muted:
        parts.append(page[at:])
    flush()
    if all(block.aside for block in out):
        for block in out:
            block.aside = 0 if block.spared else block.aside
    return out


def container_scores(found: list[Block]) -> dict[str, float]:
    """Running text by container path: each block counts in full for the containers of the
    article it directly stands in, and by less the further out they are."""
    scores: dict[str, float] = {}
    for block in found:
        if block.aside:
            continue
        worth = max(0, len(block.text) - 2 * block.linked)
        for step, path in enumerate(reversed(block.holders)):
            sure = 2.0 if path.rpartition(">")[2].partition(".")[0] in ("article", "main") else 1.0
            scores[path] = scores.get(path, 0.0) + sure * worth * 0.8 ** step
    return scores


def container_leads(found: list[Block], scores: dict[str, float]) -> dict[str, float]:
    """By how much each container path scores above the best of the containers around it."""
    leads: dict[str, float] = {}
    for holders in {b.holders for b in found if not b.aside}:
        best = 0.0
        for path in holders:
            leads.setdefault(path, scores[path] - best)
            best = max(best, scores[path])
    return leads


def own_path(found: list[Block], ranked: list[str]) -> str | None:
    """The first of the ``ranked`` paths that the page has and that is not around another."""
    known, inner, outer = set(ranked), set(), set()
    for holders in {b.holders for b in found if not b.aside}:
        own = [path for path in holders if path in known]
        inner.update(own[-1:])
        outer.update(path for path in own if path != own[-1])
    return next((path for path in ranked if path in inner and path not in outer), None)


def text_at(found: list[Block], path: str | None) -> str:
    """The article's blocks inside containers of ``path``; all of the page's if it has none."""
    def kept(where: str | None) -> list[str]:
        return [b.text for b in found if not b.aside and (where is None or where in b.holders)]

    return "\n".join((kept(path) if path else []) or kept(None))


def host_of(url) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def path_votes(pages: DataFrame) -> DataFrame:
    """``(host, path, votes, lead, pages)``: each page shares one vote among its container
    paths; ``lead`` is what a path has above the containers around it on the same pages."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[tuple[str, str], tuple[float, float, int]] = {}
            for host, page in zip(batch["host"], batch["html"]):
                found = blocks(page)
                scores = container_scores(found)
                total = sum(scores.values())
                for path, lead in container_leads(found, scores).items() if total else ():
                    votes, leads, n = sums.get((host, path), (0.0, 0.0, 0))
                    sums[host, path] = votes + scores[path] / total, leads + lead / total, n + 1
            yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=["host", "path", "votes", "lead", "pages"])

    rows = pages.select(host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    votes = rows.mapInPandas(run, "host string, path string, votes double, lead double, pages long")
    return votes.groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("votes", "lead", "pages")])


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, paths)``: all paths that a host vouches for, by their mean vote over the pages
    that have them, best first."""
    most = F.max("pages").over(Window.partitionBy("host"))
    good = path_votes(pages).withColumn("most", most).where(
        (F.round("lead", 6) > 0) & (F.col("pages") >= F.least(F.col("most"), F.lit(SUPPORT))))
    place = F.round(-F.col("votes") / F.col("pages"), 6).alias("place")
    ranked = good.groupBy("host").agg(F.array_sort(F.collect_list(F.struct(place, "path"))).alias("all"))
    return ranked.select("host", F.col("all.path").alias("paths"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page row.

    A null page or one without an article gives an empty text; a null url counts as a
    host of its own. Repeated rows are all returned.
    """
    winners = checkpointed(host_paths(pages))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page, paths in zip(batch["html"], batch["paths"]):
                found = blocks(page)
                out.append(text_at(found, own_path(found, [] if paths is None else list(paths))))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": out})

    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    return sized_join(rows, winners, "host", "left").mapInPandas(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_texts(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
