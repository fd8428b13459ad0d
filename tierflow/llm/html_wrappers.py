"""Main text of web pages by union-free wrappers, inferred for each host.

A page is read as a stream of text blocks, each with the elements around it.
Stretches that follow each other again become repeated groups.  The streams of a
host's pages are then aligned one after another: what one side lacks becomes
optional, and each slot counts on how many pages it holds which text.  The
result is a regular expression without alternatives.  Texts that a slot repeats
on half of its pages (``LEAST_PAGES`` at least) are the host's template, such as
menus and notices that no markup gives away; texts that differ are content.

An article or main element says itself where the text of its page is, so there
only marked boilerplate goes.  On other pages the template goes as well.

All pages of a host count; equal streams count once, and streams are aligned in
two steps so that a host with very many pages is shared out.  Null, empty and
broken pages give the text that can be read, or "".
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import add_columns
from tierflow.session import shuffle_partitions, table, work_folder

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""", re.S)
LABEL = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "xmp"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
             "strike sub sup time tt u var wbr input link meta base source track picture".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre hr option caption figcaption".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE = {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "svg", "object", "audio", "video"}
NOISE = re.compile(r"(?:^|[\s_.-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
                   r"login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|promoted|related|replies|search|share|"
                   r"sharing|sidebar|social|sponsored|sponsor|subscribe|toolbar|widget)(?:$|[\s_.-])", re.I)
STATE = re.compile(r"(?<!\S)(?:(?:no|not|has|with|without|hide|show)[_-]\S*|\S*[_-](?:open|closed|on|off|enabled|disabled))(?!\S)", re.I)
NEAREST = 8  # elements around a text that tell its slot from others
LEAST_PAGES = 3  # two pages with the same text may be copies
IN_MAIN, IN_ARTICLE = 1, 2


class Page:
    """The elements of a page (name, parent and whether marked as noise, parents first) and its text blocks."""

    def __init__(self, html: str):
        self.names, self.parents, self.noisy = [""], [0], [False]
        self.blocks: list[tuple[int, str, str]] = []  # element, leaf element in it, decoded text
        self._read(html)

    def _read(self, html: str) -> None:
        stack, opened = [0], defaultdict(int)
        leaf, parts, at, end = "", [], 0, len(html)

        def block():
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                self.blocks.append((stack[-1], leaf, text))

        def element(name, attributes):
            self.names.append(name)
            self.parents.append(stack[-1])
            self.noisy.append(name not in ("html", "body", "main") and _is_noise(attributes))
            return len(self.names) - 1

        while at < end:
            tag = TOKEN.search(html, at)
            parts.append(unescape(html[at:tag.start() if tag else end]))
            if not tag:
                break
            at, name = tag.end(), (tag[2] or "").lower()
            if name in INLINE or not name:
                if name in ("br", "img"):
                    parts.append(" ")
                continue
            block()
            if self.noisy[stack[-1]] and self.names[stack[-1]] in LEAVES:
                stack.pop()  # a marked leaf ends where the next block begins
            leaf = ""
            if name in RAW:
                if not tag[1]:
                    close = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
                    at = close.end() if close else end
            elif name in LEAVES:
                if not tag[1]:
                    leaf = name
                    if _is_noise(tag[3]):
                        stack.append(element(name, tag[3]))
            elif tag[1]:
                if opened[name]:
                    while stack:
                        closed = self.names[stack.pop()]
                        opened[closed] -= 1
                        if closed == name:
                            break
            else:
                if name == "body":
                    del stack[1:]
                    opened.clear()
                if not tag[3].endswith("/>"):
                    stack.append(element(name, tag[3]))
                    opened[name] += 1
        block()

    def path(self, element: int, leaf: str) -> str:
        """The slot of a text: the nearest elements around it."""
        names = [leaf]
        while element and len(names) <= NEAREST:
            names.append(self.names[element])
            element = self.parents[element]
        return "/".join(names[::-1])

    def readable(self) -> list[tuple[str, str, int]]:
        """(slot, text, whether in the main or an article element) outside marked boilerplate.

        Elements marked as noise stay if they hold the page's article or all its
        text, and forms if they hold half of it: those wrap the page.  Of an
        article's own header the headings stay.
        """
        count = len(self.names)
        inside, titles, hidden, size = [0] * count, [False] * count, [False] * count, [0] * count
        for k in range(1, count):
            name, up = self.names[k], self.parents[k]
            titles[k] = titles[up] or name == "header" and inside[up] > 0
            inside[k] = inside[up] | IN_MAIN * (name == "main") | IN_ARTICLE * (name == "article")
            hidden[k] = hidden[up] or name in BOILERPLATE and not titles[k]
        for k, _, text in self.blocks:
            size[k] += 0 if hidden[k] else len(text)
        for k in range(count - 1, 0, -1):
            size[self.parents[k]] += size[k]

        def largest(name):
            return max((k for k in range(count) if self.names[k] == name), key=size.__getitem__, default=0)

        main, article = largest("main"), largest("article")
        centre = main if main and 2 * size[article] * (article > 0) < size[main] else article if size[article] else main
        around, k = set(), centre
        while k:
            around.add(k)
            k = self.parents[k]
        within = [k == centre for k in range(count)]
        for k in range(1, count):
            within[k] |= within[self.parents[k]]
            share = size[k] / size[centre] if within[k] and size[centre] else 0
            hidden[k] |= hidden[self.parents[k]] or k not in around and (
                self.noisy[k] and share < 1 or self.names[k] == "form" and share < 0.5)
        return [(self.path(k, leaf), text, inside[k]) for k, leaf, text in self.blocks
                if not hidden[k] and (not titles[k] or leaf in HEADINGS)]


def _is_noise(attributes: str) -> bool:
    """Whether a class, id or role names boilerplate; words on the page's state, such as no-sidebar, don't count."""
    return any(NOISE.search(STATE.sub(" ", a or b or c)) for a, b, c in LABEL.findall(attributes))


# A wrapper is a list of [item, optional, repeated, pages, texts]: an item is a slot's path or a nested
# wrapper, and texts has the number of pages for each text's checksum.


def _key(part: list):
    return part[0] if isinstance(part[0], str) else tuple(map(_key, part[0]))


def _joined(one: list, two: list, apart: bool) -> list:
    """One part for two with the same key, from different pages (``apart``) or from the same."""
    both = (lambda a, b: a + b) if apart else max
    item = one[0] if isinstance(one[0], str) else [_joined(a, b, apart) for a, b in zip(one[0], two[0])]
    pages = both(one[3], two[3])
    texts = {t: both(one[4].get(t, 0), two[4].get(t, 0)) for t in one[4] | two[4]}
    if pages >= 16:  # texts far from half of the pages go, which bounds the wrapper
        texts = {t: n for t, n in texts.items() if 8 * n >= pages}
    return [item, one[1] or two[1], one[2] or two[2], pages, texts]


def folded(parts: list) -> list:
    """Turn neighbouring repeats of up to eight parts into repeated groups."""
    for size in range(1, 9):
        out, at = [], 0
        keys = [_key(p) for p in parts]
        while at < len(parts):
            group, again = parts[at:at + size], at + size
            while keys[again:again + size] == keys[at:at + size] and again + size <= len(parts):
                maybe = [a[1] and b[1] for a, b in zip(group, parts[again:again + size])]
                group = [_joined(a, b, False) for a, b in zip(group, parts[again:again + size])]
                if size == 1:
                    group[0][1] = maybe[0]
                again += size
            if again > at + size:
                out.append([group[0][0], group[0][1], True, *group[0][3:]] if size == 1 else [group, False, True, 0, {}])
                at = again
            else:
                out.append(parts[at])
                at += 1
        parts = out
    return parts


def aligned(one: list, two: list) -> list:
    """The wrapper that both wrappers' pages match: parts that one side lacks become optional."""
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, [_key(p) for p in one], [_key(p) for p in two], False).get_opcodes():
        if kind == "equal":
            out += [_joined(x, y, True) for x, y in zip(one[a:b], two[c:d])]
        else:
            out += [[p[0], True, *p[2:]] for p in one[a:b] + two[c:d]]
    return folded(out)


def wrapper_of(html: str) -> list:
    """The wrapper of one page; texts inside a main or article element need no comparison."""
    return folded([[path, False, False, 1, {} if inside else {str(crc32(text.encode("utf-8", "replace"))): 1}]
                   for path, text, inside in Page(html).readable()])


def expression(wrapper: list) -> str:
    """The wrapper as a readable regular expression over slots."""
    return " ".join((f"<{item}>" if isinstance(item, str) else f"({expression(item)})") + ("*" if many and maybe else "+" * many + "?" * maybe)
                    for item, maybe, many, *_ in wrapper)


def template(wrapper: list) -> dict[str, list[str]]:
    """For each slot the checksums of the texts that at least half of its pages share."""
    pages, texts = defaultdict(int), defaultdict(lambda: defaultdict(int))

    def collect(parts):
        for item, _, _, n, found in parts:
            if not isinstance(item, str):
                collect(item)
                continue
            pages[item] = max(pages[item], n)
            for text, count in found.items():
                texts[item][text] += count

    collect(wrapper)
    shared = {path: [t for t, n in found.items() if n >= LEAST_PAGES and 2 * n >= pages[path]] for path, found in texts.items()}
    return {path: found for path, found in shared.items() if found}


def main_text(html: str, shared: dict[str, list[str]]) -> str:
    """The text of a page's article, of its main element, or of all that is not its host's template.

    Articles that hold less than half of the main element's text are teasers or
    parts of it, so all of the main element counts.
    """
    found = Page(html).readable()
    main = [(text, inside) for _, text, inside in found if inside & IN_MAIN]
    articles = [text for text, inside in main or ((text, inside) for _, text, inside in found) if inside & IN_ARTICLE]
    if 2 * sum(map(len, articles)) < sum(len(text) for text, _ in main):
        articles = [text for text, _ in main]
    return "\n".join(articles or [text for path, text, _ in found
                                  if path not in shared or str(crc32(text.encode("utf-8", "replace"))) not in shared[path]])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for a table of (host, html); wrappers are JSON."""
    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["host", "wrapper"])

    def streams(batches):
        for batch in batches:
            yield rows(list({(host, json.dumps(wrapper_of(html or ""))) for host, html in zip(*(c.to_pylist() for c in batch.columns))}))

    def merged(batches):
        host, wrapper = None, []
        for batch in batches:
            for name, more in zip(*(c.to_pylist() for c in batch.columns)):
                if host is not None and name != host:
                    yield rows([(host, json.dumps(wrapper))])
                wrapper = aligned(wrapper, json.loads(more)) if name == host else json.loads(more)
                host = name
        if host is not None:
            yield rows([(host, json.dumps(wrapper))])

    shape = "host string, wrapper string"
    found = pages.select("host", "html").mapInArrow(streams, shape).distinct()
    share = F.pmod(F.xxhash64("wrapper"), F.lit(shuffle_partitions(pages.sparkSession)))
    for keys in (["host", share], ["host"]):  # first in shares of a host's streams, then all of the host
        found = found.repartition(*keys).sortWithinPartitions("host", "wrapper").mapInArrow(merged, shape)
    return found


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the blocks of the page's main text joined by newlines."""
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    folder = work_folder(spark, "templates")

    def templates(batches):
        for batch in batches:
            shared = [json.dumps(template(json.loads(w))) for w in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(shared, pa.string())], ["_host", "_template"])

    (infer_wrappers(pages.select(host.alias("host"), F.col(html).alias("html")))
     .mapInArrow(templates, "_host string, _template string").where("_template != '{}'").write.parquet(folder))
    known = spark.read.parquet(folder)  # its size decides whether it is broadcast

    def worker():
        last = [None, {}]

        def compute(batch):
            texts = []
            for page, shared in zip(batch.column(html).to_pylist(), batch.column("_template").to_pylist()):
                if shared != last[0]:
                    last[:] = shared, json.loads(shared or "{}")
                texts.append(main_text(page or "", last[1]))
            return [pa.array(texts, pa.string())]

        return compute

    joined = pages.withColumn("_host", host).join(known, "_host", "left")
    return add_columns(joined, html, "text string", worker).drop("_host", "_template")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how many code points that has."""
    found = extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
