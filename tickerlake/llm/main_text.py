"""Extracting the main text of web pages from the container that a host's pages agree on."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import checkpointed, narrow_side
from tickerlake.llm.url_rules import host_of

TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup or never text of the page.
OPAQUE = frozenset("script style noscript template iframe textarea title svg select object canvas math video audio".split())
#: Of these, the ones that may close themselves, as in XML.
DRAWN = frozenset("svg math".split())
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
                  "h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: An element of the first set ends an open one of its group within the nearest of the last set.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
            "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ASIDE = frozenset("nav aside footer menu dialog button".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
#: Class names and ids of what surrounds an article, and of the article itself.
AROUND = re.compile(r"(?!(?:has|with|no|is|layout)[-_])(?:[\w-]*[-_])?(?:nav|navbar|navigation|menu|breadcrumbs?|sidebar|masthead|topbar|footer|"
                    r"ads?|advert|adverts|advertisement|adsense|sponsor|sponsored|promo|promotion|banner|cookies?|consent|gdpr|notice|notices|"
                    r"notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|"
                    r"recommended|recommendations|widget|toolbar|pagination|pager|disclaimer|copyright|search)(?:[-_][\w-]*)?", re.I)
COMMENTS = re.compile(r"(?:(?:user|reader|post|article)[-_])?(?:comments?|replies|reply|respond|responses|disqus|discussion)(?:[-_][\w-]*)?", re.I)
HEADER = re.compile(r"(?:(?:site|page|top|main|global)[-_])?header", re.I)
ARTICLE = re.compile(r"(?:[\w-]*[-_])?(?:article|post|entry|story|content|main|body|text)(?:[-_](?:body|content|text|main))?", re.I)

#: Elements that are open at once, as in browsers; deeper ones count as part of the last.
DEEPEST = 512
STORY = re.compile(r"\.[^>]*(?:article|post|entry|story)[^>]*$", re.I)


class Element:
    """An open or closed element: its generalised path and what its names say about it."""

    __slots__ = ("tag", "parent", "path", "aside", "article", "whole", "inside", "holds", "score")

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
        names = found.get("class", "").split()
        marks = [re.sub(r"[-_]?\d+", "", name) for name in [*names, *found.get("id", "").split()]]
        step = ".".join([tag, *sorted({re.sub(r"\d+", "", name) for name in names} - {""})]) + "[role=main]" * (found.get("role") == "main")
        self.tag, self.parent, self.score, self.holds = tag, parent, 0.0, False
        self.path = f"{parent.path}>{step}" if parent else step
        self.article = tag in ("article", "main") or found.get("role") == "main" or any(map(ARTICLE.fullmatch, marks))
        #: how surely it holds an article from title to end: 3 if it is one, 2 for the main part, 1 by its classes
        self.whole = 3 if tag == "article" else 2 if tag == "main" or found.get("role") == "main" else int(
            self.article and tag not in ("html", "body") and bool(STORY.search(step)))
        self.inside = bool(parent and (parent.inside or parent.tag in ("article", "main") or parent.article and STORY.search(parent.path)))
        root = tag in ("html", "body", "main")
        hidden = found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")) or re.search(r"(?:^|\s)hidden(?:\s|$)", attributes)
        #: 2: never part of the article; 1: only if it holds the article
        self.aside = 0
        if not root:
            if tag in ASIDE or hidden or found.get("role") in ROLES or any(map(COMMENTS.fullmatch, marks)):
                self.aside = 2
            elif (tag == "header" or any(map(HEADER.fullmatch, marks))) and not self.inside and tag != "article" or any(map(AROUND.fullmatch, marks)):
                self.aside = 1
        if self.article:
            while parent and not parent.holds:
                parent.holds = True
                parent = parent.parent

    def widened(self) -> Element:
        """The surest and then outermost element from this one up that holds a whole article, else this one."""
        best = element = self
        while element:
            if element.whole and element.whole >= best.whole:
                best = element
            element = element.parent
        return best

    def left_out(self) -> bool:
        element = self
        while element:
            if element.aside == 2 or element.aside == 1 and not (element.holds or element.tag == "article"):
                return True
            element = element.parent
        return False


def blocks_of(page: str) -> list[tuple[Element, str, int]]:
    """The page's blocks of text in order: innermost block element, text with single spaces, characters in links."""
    root = Element("html", "", None)
    open_elements, found, pieces = [root], [], []
    linked = position = 0
    last = page.rfind(">") + 1  # no tag ends after this

    def close(count: int) -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(pieces)).split()):
            owner = next(e for e in reversed(open_elements) if e.tag in BLOCK)
            found.append((owner, text, min(linked, len(text))))
        pieces.clear()
        linked = 0
        del open_elements[max(count, 1):]

    def nearest(tags: frozenset | set, stop: frozenset | set = frozenset()) -> int:
        for place in range(len(open_elements) - 1, 0, -1):
            if open_elements[place].tag in tags:
                return place
            if open_elements[place].tag in stop:
                break
        return 0

    while match := TAG.search(page, position, last):
        text = page[position:match.start()]
        pieces.append(text)
        if text and any(e.tag == "a" for e in open_elements[-3:]):
            linked += len(text)
        position = match.end()
        if match[0] == "<!--":
            end = page.find("-->", position)
            position = end + 3 if end >= 0 else len(page)
            continue
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            if place := nearest({tag}):
                close(place) if tag in BLOCK else open_elements.__delitem__(slice(place, None))
        elif tag in DRAWN and (match[3] or match[6] or "").endswith("/"):
            continue
        elif tag in OPAQUE:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag == "br":
            pieces.append(" ")
        elif tag == "html":
            continue
        else:
            if tag in BLOCK:
                close(nearest({"p"}) or len(open_elements))
                if tag in SIBLINGS and (place := nearest(set(SIBLINGS[tag][0].split()), set(SIBLINGS[tag][1].split()))):
                    close(place)
            if tag not in VOID and len(open_elements) < DEEPEST:
                open_elements.append(Element(tag, match[3] or match[6] or "", open_elements[-1]))
    pieces.append(page[position:])
    close(1)
    return found


def without_small_forms(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """Leave out the texts of forms, except of those around the article.

    Some sites wrap their whole pages in a form. A form counts as such if it
    holds an article or main element, or at least half of the text outside links.
    """
    whole, held = 0, {}
    for owner, text, linked in blocks:
        element, article = owner, False
        while element:
            if element.tag == "form":
                held[element] = held.get(element, 0) + (float("inf") if article else len(text) - linked)
            article = article or element.tag in ("article", "main")
            element = element.parent
        whole += len(text) - linked
    small = {form for form, size in held.items() if 2 * size < whole}

    def in_small(element: Element | None) -> bool:
        while element and element not in small:
            element = element.parent
        return element is not None

    return [block for block in blocks if not in_small(block[0])] if small else blocks


def candidate(page: str) -> tuple[str, list[tuple[str, str]]]:
    """The path of the page's best container, and its blocks of text with their paths.

    A block counts for every container around it: by its characters outside
    links, less those in links, less a little so that scattered short texts
    count against a container. Containers named like an article get a bonus.
    The best one is widened to the article around it, whose short title may have
    counted against it.
    """
    kept = without_small_forms([block for block in blocks_of(page) if not block[0].left_out()])
    containers: dict[int, Element] = {}
    for owner, text, linked in kept:
        element = owner if owner.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "tr", "pre", "blockquote") else owner.parent
        while element:
            element.score += len(text) - 2 * linked - 20
            containers[id(element)] = element
            element = element.parent
    best = max(containers.values(), key=lambda e: (e.score + e.article * (100 + 0.3 * abs(e.score)), len(e.path)), default=None)
    return best.widened().path if best else "", [(owner.path, text) for owner, text, _ in kept]


def text_at(path: str, blocks: list[tuple[str, str]]) -> str:
    """The text of all containers at a path, in page order."""
    return " ".join(text for place, text in blocks if place == path or place.startswith(f"{path}>"))


def chosen_text(own: str, agreed: str | None, blocks: list[tuple[str, str]]) -> str:
    """The text at the host's path, or at the page's own if the host's lies inside it and holds less, or holds less than half."""
    mine, text = text_at(own, blocks), text_at(agreed or own, blocks)
    least = len(mine) if agreed and agreed.startswith(f"{own}>") else len(mine) / 2
    return text if len(text) >= least else mine


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Extract the article of every page without what surrounds it.

    Each page votes for the generalised path of its best container (tags with
    their classes and a main role, digits left out). The path with most votes
    on a host then gives the text of all the host's pages. A page keeps its own
    choice if that encloses the host's and holds more, or if it holds more than
    twice as much.

    Returns the key, the url, ``text``, ``n_chars`` (code points) and ``path``
    (the host's choice), one row per input row. A null or empty page gives an
    empty text, pages without a host vote together, repeated rows are extracted
    each, and an empty input gives no rows.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                        F.coalesce(F.col(page), F.lit("")).alias("page"))

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [candidate(x) for x in batch["page"]]
            packed = [zstandard.compress(json.dumps(blocks, ensure_ascii=False).encode("utf-8", "surrogatepass"), 3) for _, blocks in found]
            yield batch[["id", "url", "host"]].assign(own=[path for path, _ in found], blocks=packed)

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for own, agreed, packed in zip(batch["own"], batch["path"], batch["blocks"], strict=True):
                blocks = json.loads(zstandard.decompress(packed).decode("utf-8", "surrogatepass"))
                texts.append(chosen_text(own, agreed, blocks))
            yield batch[["id", "url", "path"]].assign(text=texts)

    pages_parsed = checkpointed(rows.mapInPandas(parsed, f"id {pages.schema[key].dataType.simpleString()}, url string, host string, own string, blocks binary"))
    votes = pages_parsed.where("own != ''").groupBy("host", "own").count()
    first = Window.partitionBy("host").orderBy(F.desc("count"), "own")
    agreed = votes.withColumn("_place", F.row_number().over(first)).where("_place = 1").select("host", F.col("own").alias("path"))
    out = pages_parsed.join(narrow_side(checkpointed(agreed)), "host", "left").mapInPandas(
        extracted, f"id {pages.schema[key].dataType.simpleString()}, url string, path string, text string")
    return out.select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"), "path")
