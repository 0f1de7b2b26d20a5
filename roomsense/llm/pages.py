"""Main text of web pages, with wrappers inferred for each host.

A page is read as a stream of text slots, each named by the elements around it and the
class of the innermost. All
streams of a host are aligned, in groups and then group by group, into one expression without
alternatives: slots that follow each other again become repeated groups, slots that
some pages lack become optional. The wrapper tells which slots can hold an article.
Slots whose text is the same on different pages hold none, unless they are headings or
labels of a slot that follows them in the wrapper and does hold some. Each page then gives
the slots found inside its article element or, where it has none there, all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.tables import broadcast_if_small, map_rows, stored

#: Elements whose text is never shown as running text.
HIDDEN = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "select", "object"}
#: Elements that stand around the article and not for it.
#: Header and form elements can also hold the headline or the whole page; see ``blocks``.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
#: Words of class, id and role values that mark such parts.
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Words before one of these that say what else a page has, as in ``has-sidebar``.
BESIDE = re.compile(r"\b(?:has|no|with|without)[-_]?[a-z]+", re.I)
ARTICLE = {"article", "main"}
#: Elements that name the text after them. A top heading that never changes names the site.
LABELS = {"h2", "h3", "h4", "h5", "h6", "dt", "th", "caption", "summary", "legend"}
#: Elements inside a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
#: Elements that end where the next of the same kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]+|"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|['"])*+)(?:>|\Z)""", re.S)
HAS_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Signs that mark groups in a wrapper, which odd element names could hold.
SIGNS = str.maketrans("()+?", "____")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: About how many streams or partial wrappers of a host one task aligns at a time.
TOGETHER = 64


@dataclass(eq=False)
class Element:
    """An open element; ``mark`` is ``-`` or, by its class words alone, ``~`` if it stands around the article."""

    name: str
    mark: str
    words: str


def blocks(html: str) -> list[tuple[str, str]]:
    """Slot name and text of each block of text, in page order.

    A form, or an element marked by its class, that holds the top heading or the main element
    stands around nothing. The same goes for a header inside the article.
    """
    path: list[Element] = []
    parts: list[str] = []
    found_blocks: list[tuple[tuple[Element, ...], str]] = []
    at, code = 0, False

    def end_block() -> None:
        line = " ".join("".join(parts).split())
        parts.clear()
        if line:
            found_blocks.append((tuple(path), line))

    while found := TAG.search(html, at):
        if found.start() > at:
            parts.append(unescape(html[at:found.start()]))
        at = found.end()
        name = (found[2] or "").lower().translate(SIGNS)
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "code":
                code = not found[1]
            elif not found[1] and not code and _mark(name, found[3]) and all(e.name != "pre" for e in path):
                at = _end_of(html, name, at)
        elif name in HIDDEN and not found[1]:
            at = _end_of(html, name, at)
        elif name and name not in VOID:
            end_block()
            open_ = [e.name for e in path]
            if found[1]:
                if name in open_:
                    del path[len(open_) - 1 - open_[::-1].index(name):]
            else:
                if open_ and open_[-1] in SELF_CLOSING and (open_[-1] == name or open_[-1] == "p"):
                    path.pop()
                if name in ("h1", "main"):
                    for place, element in enumerate(path):
                        inside = not ARTICLE.isdisjoint(open_[:place])
                        if element.mark == "~" or element.name == "form" or element.name == "header" and inside:
                            element.mark = ""
                path.append(Element(name, _mark(name, found[3]), _class(found[3])))
        elif name:
            end_block()
    parts.append(unescape(html[at:]))
    end_block()
    return [("/".join(e.mark + e.name for e in own) + (own[-1].words if own else ""), line) for own, line in found_blocks]


def _mark(name: str, attributes: str) -> str:
    if name in AROUND:
        return "-"
    words = (w for value in NAMED.findall(attributes) for w in re.split(r"[^a-z]+", BESIDE.sub("", "".join(value)).lower()))
    return "~" if name not in ("html", "body", *ARTICLE) and any(w in AROUND_WORDS for w in words) else ""


def _class(attributes: str) -> str:
    """The words of the class as a last part of the slot name; numbers in it often differ by page."""
    found = CLASS.search(attributes)
    words = re.findall("[a-z]+", "".join(filter(None, found.groups())).lower()) if found else ()
    return f"/.{'.'.join(words)}" if words else ""


def _end_of(html: str, name: str, at: int) -> int:
    closing = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
    return closing.end() if closing else len(html)


def stream(slots: list[str]) -> list[str]:
    """A page's slots with groups of up to four that repeat at once written as one repeated group."""
    for width in range(1, 5):
        out: list[str] = []
        at = 0
        while at < len(slots):
            group, n = slots[at:at + width], 1
            while len(group) == width and slots[at + n * width:at + (n + 1) * width] == group:
                n += 1
            out += [f"({' '.join(group)})+"] if n > 1 and not group[0].endswith("+") else slots[at:at + 1]
            at += n * width if n > 1 and not group[0].endswith("+") else 1
        slots = out
    return slots


def slots_of(token: str) -> list[str]:
    return re.sub(r"[()+?]", "", token).split(" ")


def fold(tokens: list[str]) -> list[str]:
    """Make one repeated group, whose slots may each be missing, of all from a slot's first to its last place.

    No slot then stands twice, so a wrapper never has more slots than its host.
    """
    last = {slot: at for at, token in enumerate(tokens) for slot in slots_of(token)}
    out: list[str] = []
    at = 0
    while at < len(tokens):
        start = end = at
        slots: dict[str, None] = {}
        while at <= end:
            own = slots_of(tokens[at])
            slots.update(dict.fromkeys(own))
            end = max(end, *(last[slot] for slot in own))
            at += 1
        optional = "?" * all(token.endswith("?") for token in tokens[start:at])
        out.append(tokens[start] if at == start + 1 else f"({' '.join(slots)})+{optional}")
    return out


def infer_wrapper(streams: list[list[str]]) -> list[str]:
    """Align folded streams or wrappers one after the other; what one side lacks becomes optional.

    A slot that only repeats on one side repeats in the wrapper.
    """
    bare = lambda token: token.removesuffix("?").removesuffix(")+").removeprefix("(")
    wrapper = streams[0]
    for tokens in streams[1:]:
        aligned: list[str] = []
        matcher = SequenceMatcher(None, [bare(t) for t in wrapper], [bare(t) for t in tokens], autojunk=False)
        for kind, i, j, k, m in matcher.get_opcodes():
            if kind == "equal":
                for a, b in zip(wrapper[i:j], tokens[k:m]):
                    aligned.append(max(a.removesuffix("?"), b.removesuffix("?"), key=len) + "?" * ("?" in (a[-1], b[-1])))
            else:
                aligned += [t.removesuffix("?") + "?" for t in wrapper[i:j] + tokens[k:m]]
        wrapper = fold(aligned)
    return wrapper


def merge_streams(streams: DataFrame) -> DataFrame:
    """One wrapper for each ``host`` from all its distinct ``stream`` rows, by rounds of bounded groups."""
    def align(row: dict) -> Iterator[tuple]:
        yield row["host"].decode(), "\n".join(infer_wrapper([s.split("\n") for s in row["streams"]]))

    streams = stored(streams.distinct(), "streams")
    while (most := streams.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("stream"), F.lit(-(-most // TOGETHER)))
        groups = streams.groupBy("host", part.alias("part")).agg(F.array_sort(F.collect_list("stream")).alias("streams"))
        streams = stored(map_rows(groups, align, "host string, stream string").distinct(), "streams")
    return streams


def is_open(slot: str, marks: tuple[str, ...] = ("-", "~")) -> bool:
    """Whether no element around the slot stands around the article."""
    return not any(part.startswith(marks) for part in slot.split("/"))


def in_article(slot: str) -> bool:
    return not ARTICLE.isdisjoint(slot.split("/"))


def is_label(slot: str) -> bool:
    return not LABELS.isdisjoint(slot.split("/"))


def article_slots(wrapper: list[str], fixed: set[str]) -> list[str]:
    """Slots of the wrapper that can hold an article.

    A fixed label is one if the text that comes next in the wrapper is; in a repeated
    group, the first slots come next after the last ones.
    """
    kept: set[str] = set()
    named = False
    for token in reversed(wrapper):
        slots = [slot for slot in slots_of(token) if is_open(slot)]
        for slot in reversed(slots * 2 if token.startswith("(") else slots):
            if not is_label(slot):
                named = slot not in fixed
            if named or slot not in fixed:
                kept.add(slot)
    return sorted(kept)


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def fixed_slots(outlines: DataFrame) -> DataFrame:
    """``host, fixed``: the slots that hold the same text on different pages.

    ``texts`` has a digest of each slot's text. Pages are different if their text differs in
    slots whose text changes, so copies of a page count once.
    """
    def differing(slots: DataFrame, value: str, name: str) -> DataFrame:
        return (slots.groupBy("host", "slot").agg(F.min(value).alias("low"), F.max(value).alias("high"))
                .where("low != high").groupBy("host").agg(F.collect_list("slot").alias(name)))

    texts = outlines.select("host", F.explode("texts").alias("slot", "text"))
    changing = stored(differing(texts, "text", "changing"), "changing")
    known = F.coalesce("changing", F.array().cast("array<string>"))
    changes = lambda slot, _: F.array_contains(known, slot)
    pages = (outlines.select("host", "texts").join(broadcast_if_small(changing, 100_000, F.size("changing")), "host", "left")
             .select("host", F.xxhash64(F.array_sort(F.map_entries(F.map_filter("texts", changes)))).alias("page"),
                     F.explode(F.map_filter("texts", lambda slot, text: ~changes(slot, text))).alias("slot", "text")))
    return differing(pages, "page", "fixed")


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each page, its article blocks joined by empty lines.

    Where class words alone would leave nothing of a page without an article element, they do not count.
    Null and empty pages, and pages without an article, give an empty text. Pages
    without a host in their address share a wrapper. Repeated rows each give their text.
    """
    hosted = pages.select("page_id", "url", "html").withColumn(
        "host", F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1), F.lit(""))))

    def outline(row: dict) -> Iterator[tuple]:
        found = blocks((row["html"] or b"").decode("utf-8", "replace"))
        texts: dict[str, dict[str, None]] = {}
        for slot, text in found:
            if is_open(slot):
                texts.setdefault(slot, {})[text] = None
        if found:
            yield (row["host"].decode(), "\n".join(fold(stream([slot for slot, _ in found]))),
                   [(slot, _digest("\n".join(own))) for slot, own in texts.items()])

    outlines = stored(map_rows(hosted, outline, "host string, stream string, texts map<string, bigint>"), "outlines")
    streams = merge_streams(outlines.select("host", "stream"))
    fixed = fixed_slots(outlines)

    def wrap(row: dict) -> Iterator[tuple]:
        wrapper = row["stream"].decode().split("\n")
        yield row["host"].decode(), " ".join(wrapper), article_slots(wrapper, set(row["fixed"] or ()))

    wrappers = stored(map_rows(streams.join(fixed, "host", "left"), wrap,
                               "host string, wrapper string, slots array<string>"), "wrappers")

    def read(row: dict) -> Iterator[tuple]:
        slots = set(row["slots"] or ())
        html = (row["html"] or b"").decode("utf-8", "replace")
        found = blocks(html)
        kept = [(slot, text) for slot, text in found if slot in slots]
        if not any(is_open(slot) for slot, _ in found) and not HAS_ARTICLE.search(html):
            kept = [(slot, text) for slot, text in found if is_open(slot, ("-",))]
        inside = [(slot, text) for slot, text in kept if in_article(slot)]
        yield row["page_id"], row["url"] and row["url"].decode(), "\n\n".join(text for _, text in inside or kept)

    joined = hosted.join(broadcast_if_small(wrappers.drop("wrapper"), 100_000, F.size("slots")), "host", "left")
    return map_rows(joined, read, "page_id long, url string, text string", 500)
