"""Main text of web pages, found in the slots of the template that the pages of a host share.

An element's place is its path of names from the root, told apart from siblings of the same name by its
order. Places that most pages of a host have are its template, nested as their elements are. A slot
that holds the same few texts on all these pages was written by the template: a menu, a sidebar, a
notice. Text that differs from page to page is main text. Names help where they say more: an article
that differs holds all of the main text, and navigation, adverts, forms and the like hold none.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.tables import read_table, saved

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?[a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements whose text is never main text, and words in a class, id or role that say the same.
ASIDE_ELEMENTS = set("head title nav header footer aside form button select textarea noscript template iframe svg dialog".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header menu nav "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe toolbar widget".split())
# Words after which such a name stands for a part of an aside, and words that make it tell of the page's layout.
PART_NAMES = set("area bar block body box container content inner item items left links list panel right section slot text unit wrap wrapper".split())
LAYOUT_NAMES = set("has hide is no not show with without".split())
MAIN_ELEMENTS = ["article", "main"]
# Elements within a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that one of the same group ends if it was left open; any block ends a paragraph.
LEFT_OPEN = {"li": "li", "dt": "dd", "dd": "dd", "td": "td", "th": "td", "tr": "tr", "option": "option"}
# Share of a host's pages, in percent, that a place of its template must occur on, and how many at least.
TEMPLATE_PAGES, LEAST_PAGES = 50, 3
# Distinct texts per 100 distinct pages up to which a slot repeats itself.
REPEATED_TEXTS = 50


def _name(match: re.Match) -> str | None:
    """A tag's name with its class, id and role; None for comments, scripts and styles."""
    if match[2] is None:
        return None
    names = " ".join(sorted({w for m in NAMES.findall(match[3] or "") for w in "".join(m).lower().split()}))
    return match[2].lower() + ("." + names if names else "")


def elements(tags: list[str | None]) -> list[tuple[int, str, int, int]]:
    """``(place, name, first, last)`` of every element that isn't inline, the whole page first.

    ``tags`` are a page's tags in order. The element holds the texts before its tags ``first`` to ``last``.
    """
    found = []
    stack = [(0, "", 0, Counter())]
    is_open: Counter = Counter()

    def close(at: int) -> None:
        place, name, first, _ = stack.pop()
        is_open[name.partition(".")[0]] -= 1
        found.append((place, name, first, at))

    for at, name in enumerate(tags):
        element = name.partition(".")[0] if name else ""
        if not element or element.lstrip("/") in INLINE or element in VOID:
            continue
        if element.startswith("/"):
            while is_open[element[1:]]:
                last = stack[-1][1].partition(".")[0]
                close(at)
                if last == element[1:]:
                    break
            continue
        above = stack[-1][1].partition(".")[0]
        if above == "p" or (above in LEFT_OPEN and LEFT_OPEN[above] == LEFT_OPEN.get(element)):
            close(at)
        place, _, _, names = stack[-1]
        names[name] += 1
        stack.append((xxhash.xxh3_64_intdigest(f"{place} {name} {names[name]}") >> 1, name, at + 1, Counter()))
        is_open[element] += 1
    while stack:
        close(len(tags))
    return found[::-1]


def slot_texts(page: str) -> list[tuple[int, str, int]]:
    """``(place, name, text)`` of every element that holds text, its text as a hash."""
    tags, sums, at = [], [0], 0
    for match in TAG.finditer(page):
        text = " ".join(page[at : match.start()].split())
        sums.append(sums[-1] + (xxhash.xxh3_64_intdigest(text) if text else 0))
        tags.append(_name(match))
        at = match.end()
    text = " ".join(page[at:].split())
    sums.append(sums[-1] + (xxhash.xxh3_64_intdigest(text) if text else 0))
    return [(place, name, (sums[last + 1] - sums[first]) % 2**63) for place, name, first, last in elements(tags) if sums[last + 1] > sums[first]]


def _names_aside(name: str) -> bool:
    """Whether a class, id or role names an aside: ``site-menu`` and ``ad-box`` do, ``no-sidebar`` and ``ad-hoc`` don't."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    if not LAYOUT_NAMES.isdisjoint(words):
        return False
    while len(words) > 1 and words[-1] in PART_NAMES:
        words.pop()
    return bool(words) and words[-1] in ASIDE_NAMES


def _is_aside(tag: str, in_main: bool = False) -> bool:
    """Whether a tag begins an aside. A header within the main region holds its headline and is none."""
    element, _, names = tag.partition(".")
    if element in ("html", "body") or (in_main and (element == "header" or "header" in re.split(r"[^a-z]+", names))):
        return False
    return element in ASIDE_ELEMENTS or any(map(_names_aside, names.split()))


def _covered(spans: list[tuple[int, str, int, int]], n_tags: int) -> list[bool]:
    """For each of a page's texts, whether one of the elements ``spans`` holds it."""
    steps = [0] * (n_tags + 2)
    for _, _, first, last in spans:
        steps[first] += 1
        steps[last + 1] -= 1
    return [n > 0 for n in accumulate(steps)]


def main_text(page: str, repeated: set[int], regions: set[str]) -> str:
    """The main text of a page whose host repeats itself at the places ``repeated``.

    ``regions`` are the names of the article and main elements of the host's template. Blocks are joined
    by one space, and so is white space inside them. Without such an element in the template or the
    page, all other slots outside of asides count.
    """
    tags = [(m, _name(m)) for m in TAG.finditer(page)]
    spans = elements([n for _, n in tags])
    repeats = [e for e in spans if e[0] in repeated]
    # By the number of the tag that follows a text: whether the template wrote it.
    is_template = _covered([e for e in repeats if e[1].partition(".")[0] in MAIN_ELEMENTS], len(tags))
    present = {n.partition(".")[0] for k, (_, n) in enumerate(tags) if n and not n.startswith("/") and not is_template[k + 1]}
    of_template = {n.partition(".")[0] for n in regions}
    # An element of the template comes before one that only this page has.
    main = next((e for known in (of_template & present, present) for e in MAIN_ELEMENTS if e in known), None)
    if main is None:
        is_template = _covered(repeats, len(tags))
    # What lies around the longest main region is no aside, whatever its name, nor is a form around the headline.
    starts = [m.start() for m, _ in tags] + [len(page)]
    region = max((e for e in spans if e[1].partition(".")[0] == (main or "h1") and not _is_aside(e[1]) and not is_template[e[2]]),
                 key=lambda e: starts[e[3]] - starts[e[2] - 1], default=None)
    around = {e[2] - 1 for e in spans if region and e[2] < region[2] and region[3] <= e[3] and (main or e[1].partition(".")[0] == "form")}
    found: list[str] = []
    at, depth, aside, aside_depth = 0, 0 if main else 1, None, 0
    for k, (match, name) in enumerate(tags):
        if depth and aside is None and not is_template[k]:
            found.append(page[at : match.start()])
        at = match.end()
        if name is None:
            continue
        element = name.partition(".")[0]
        closes, element = element.startswith("/"), element.lstrip("/")
        if element == main and (aside is None or name in regions or closes):
            # The template's next region ends an aside that was never closed.
            depth, aside = max(0, depth + (-1 if closes else 1)), None
        elif aside is not None:
            aside_depth += (element == aside) * (-1 if closes else 1)
            aside = aside if aside_depth else None
        elif not closes and element not in VOID and k not in around and _is_aside(name, bool(main and depth)):
            aside, aside_depth = element, 1
        if element not in INLINE:
            found.append(" ")
    if depth and aside is None and not is_template[len(tags)]:
        found.append(page[at:])
    return " ".join(html.unescape("".join(found)).split())


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, repeated, regions)`` of ``pages(host, html)``: where the host's template repeats its text,
    and the names of the template's article and main elements that hold other text.

    Distinct texts are counted by sketches, so what is shuffled is one row for each host, place and task.
    Copies of a page don't make its text a template's: texts are compared with the host's distinct pages.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                for place, name, text in slot_texts(page or ""):
                    counts[host, place, name if name.partition(".")[0] in MAIN_ELEMENTS else "", text] += 1
            columns = list(zip(*counts, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip([*columns, counts.values()], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()], strict=True)],
                ["host", "place", "name", "text", "pages"])

    places = (
        pages.select("host", "html").mapInArrow(slots, "host string, place long, name string, text long, pages long")
        .groupBy("host", "place", "name").agg(F.sum("pages").alias("pages"), F.approx_count_distinct("text", 0.1).alias("texts"))
    )
    places = saved(places, "page_slots")
    # The whole page is the place 0.
    whole = places.filter("place = 0").select("host", F.col("pages").alias("all_pages"), F.col("texts").alias("all_texts"))
    is_repeated = (F.col("all_texts") >= LEAST_PAGES) & (
        F.col("texts") * F.col("all_pages") * 100 <= F.col("pages") * F.col("all_texts") * REPEATED_TEXTS)
    return (
        places.filter("place <> 0").join(whole, "host")
        .filter((F.col("pages") >= LEAST_PAGES) & (F.col("pages") * 100 >= F.col("all_pages") * TEMPLATE_PAGES))
        .withColumn("is_repeated", is_repeated).filter("is_repeated or name <> ''")
        .groupBy("host").agg(F.array_sort(F.collect_set(F.when(F.col("is_repeated"), F.col("place")))).alias("repeated"),
                             F.array_sort(F.collect_set(F.when(~F.col("is_repeated"), F.col("name")))).alias("regions"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Whole pages are read; a null or empty one has an empty text. Pages without a URL, or with one that
    names no host, share one template. Repeated rows are extracted each; other columns are ignored.
    """
    hosts = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]+)", 1)), F.lit("")).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", set(repeated or ()), set(regions or ())) for page, repeated, regions in
                     zip(*(batch[c].to_pylist() for c in ("html", "repeated", "regions")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    # Written first, so that the pages of a large host can be spread over tasks.
    templates = saved(host_templates(hosts), "page_templates")
    return hosts.join(templates, "host", "left").select(
        F.col("page_id").cast("long"), "url", "html", "repeated", "regions").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
