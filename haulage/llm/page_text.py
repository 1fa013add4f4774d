"""Main text of web pages by wrappers inferred per host.

A wrapper is a regular expression without alternatives for the pages of a
host. It starts as the first page and is aligned with one page after the
other. Where a page has other parts than the wrapper, the next part that both
have is looked for, and what lies between becomes an optional group. Parts of
one kind in a row are a repeated group. Text that differs becomes a slot,
text that every page has in that place belongs to the template.

The main text is what fills the slots outside of menus, adverts and the like,
with the headings between.

Each task aligns the pages that it reads, and wrappers are aligned with each
other like pages, so the pages of a large host never meet in one task.
"""

from __future__ import annotations

import html
import pickle
import re
import uuid
from bisect import bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.url_rules import url_host

#: What two pages have in common may be a quotation; from three on it is a template's.
FEWEST_PAGES = 3
#: Parts nested deeper count as text of the part around them.
DEEPEST = 100
#: A wrapper with more places and texts forgets those that only one page had.
MOST_PLACES = 2000
#: Places and texts that a task holds at a time, over all hosts.
HELD_PLACES = 200_000
#: Tasks that align the wrappers of a large host at first.
SPREAD = 32

UNREAD = "script style template noscript textarea select button iframe object svg title"
CODE = "script style"
PARTS = "html body main article section div header footer nav aside form ul ol dl table figure details dialog fieldset blockquote"
INLINE = "a abbr b bdi bdo big cite code data del dfn em font head i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr"
HEADINGS = "h1 h2 h3 h4 h5 h6 dt th caption summary"
ASIDE_PARTS = "header footer nav aside form dialog"
ASIDE_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav "
    "navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsored subscribe widget"
)
ARTICLE_PARTS = "article main"
#: Names of parts that hold the article, whatever else they are called.
CONTENT_NAMES = "article content entry main page post story"
#: ``with-sidebar`` says what a part has, not what it is.
LAYOUT_WORDS = "has no with without"

_UNREAD, _CODE, _PARTS, _INLINE, _HEADINGS, _ASIDE, _NAMES, _ARTICLE, _CONTENT, _LAYOUT = (
    frozenset(words.split()) for words in (
        UNREAD, CODE, PARTS, INLINE, HEADINGS, ASIDE_PARTS, ASIDE_NAMES, ARTICLE_PARTS, CONTENT_NAMES, LAYOUT_WORDS))
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.DOTALL | re.IGNORECASE)
_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _UNREAD}
_NAMED = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """A part of a page, or a block of text (``text`` set)."""

    kind: str
    text: str | None = None
    children: list[Element] = field(default_factory=list)
    holds_article: bool = False

    @property
    def tag(self) -> str:
        return self.kind.split(".")[0]

    def is_aside(self, in_article: bool) -> bool:
        """Whether it isn't part of the article, by its tag or its name."""
        tag, *names = self.kind.split(".")
        if tag in _ARTICLE or tag in ("html", "body"):
            return tag == "article" and _aside_name(names)  # such as a reader's comment
        if tag in _ASIDE and tag != "form":
            return not (tag == "header" and in_article)
        if self.text is not None:  # a block named header is a heading
            return _aside_name([n for n in names if "header" not in n])
        return not self.holds_article and (tag == "form" or _aside_name(names) and _CONTENT.isdisjoint(names))


def _aside_name(names: list[str]) -> bool:
    words = [re.split("[_-]+", name) for name in names]
    return any(not _NAMES.isdisjoint(w) and _LAYOUT.isdisjoint(w) for w in words)


def _kind(tag: str, attributes: str) -> str:
    """A tag with its names; numbers in them, such as an article's, are all the same."""
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    return ".".join([tag, *re.sub(r"\d+", "0", names).replace(".", " ").split()])


def read_page(source: str) -> Element:
    """The tree of a page's parts and text blocks. Unclosed elements end with the part around them."""
    root = Element("page")
    open_parts, block, kind = [root], [], "text"
    unclosed: set[str] = set()
    deeper = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            open_parts[-1].children.append(Element(kind, text))

    at = 0
    while found := _MARKUP.search(source, at):
        block.append(source[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in _UNREAD:
            if found[1] or tag in unclosed or (found[3].endswith("/") and tag not in _CODE):
                continue
            if end := _END[tag].search(source, at):
                at = end.end()
            elif tag in _CODE:
                at = len(source)
            else:
                unclosed.add(tag)
            continue
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            block.append(" ")
            continue
        end_block()
        kind = "text" if found[1] or tag in _PARTS else _kind(tag, found[3])
        if tag not in _PARTS:
            continue
        if deeper or len(open_parts) > DEEPEST and not found[1]:
            deeper += -1 if found[1] else 1
            continue
        if not found[1]:
            part = Element(_kind(tag, found[3]))
            if tag in _ARTICLE and not part.is_aside(True):
                for around in open_parts:
                    around.holds_article = True
            open_parts[-1].children.append(part)
            open_parts.append(part)
        else:
            same = [i for i, part in enumerate(open_parts) if part.tag == tag]
            del open_parts[same[-1] if same else len(open_parts):]
    block.append(source[at:])
    end_block()
    return root


def elements(page: Element) -> Iterator[tuple[str, Element, bool]]:
    """All parts and text blocks outside of asides in page order: place, element, and whether an article holds it."""
    waiting = [("", page, False)]
    while waiting:
        place, element, inside = waiting.pop()
        yield place, element, inside
        inside |= element.tag in _ARTICLE
        waiting += [(f"{place}/{c.kind}", c, inside) for c in reversed(element.children) if not c.is_aside(inside)]


def _hash(*words: str) -> int:
    return int.from_bytes(blake2b("\n".join(words).encode(), digest_size=8).digest(), "little", signed=True)


@dataclass
class Place:
    """A part or text block of a wrapper.

    ``lines`` has the texts that every page has there, ``varies`` says that
    pages also have others (a slot), and ``many`` that it may repeat. It is
    optional if fewer pages have it than the part around it.
    """

    kind: str
    pages: int
    many: bool
    is_text: bool
    lines: set[int]
    children: list[Place]
    varies: bool = False

    def expression(self) -> str:
        """The wrapper as a regular expression: # is a slot, = a text of the template."""
        inner = ("#" if self.varies else "=") if self.is_text else "".join(
            f"({c.expression()})?" if c.pages < self.pages else c.expression() for c in self.children)
        return f"({self.kind}[{inner}])+" if self.many else f"{self.kind}[{inner}]"

    def has_slot(self) -> bool:
        return self.varies if self.is_text else any(c.has_slot() for c in self.children)

    def size(self) -> int:
        return 1 + len(self.lines) + sum(c.size() for c in self.children)


def _put_together(a: Place, b: Place) -> Place:
    """Two parts of one page as a repeated group."""
    a.lines |= b.lines
    return Place(a.kind, 1, True, a.is_text, a.lines, _repeated(a.children + b.children))


def _repeated(places: list[Place]) -> list[Place]:
    """Make up to three kinds of parts that recur in a row one group."""
    out: list[Place] = []
    for place in places:
        out.append(place)
        for n in (1, 2, 3):
            if len(out) >= 2 * n and [p.kind for p in out[-n:]] == [p.kind for p in out[-2 * n:-n]]:
                out[-2 * n:] = [_put_together(a, b) for a, b in zip(out[-2 * n:-n], out[-n:], strict=True)]
                break
    return out


def page_wrapper(page: Element) -> Place:
    """The wrapper that fits one page."""

    def place(path: str, element: Element, inside: bool) -> Place:
        if element.text is not None:
            return Place(element.kind, 1, False, True, {_hash(path, element.text)}, [])
        inside |= element.tag in _ARTICLE
        parts = [place(f"{path}/{c.kind}", c, inside) for c in element.children if not c.is_aside(inside)]
        return Place(element.kind, 1, False, False, set(), _repeated(parts))

    return place("", page, False)


def align(a: Place, b: Place) -> Place:
    """The wrapper that fits the pages of both."""
    return Place(
        a.kind, a.pages + b.pages, a.many or b.many, a.is_text, a.lines & b.lines, _aligned(a.children, b.children),
        a.varies or b.varies or a.lines != b.lines)


def _aligned(one: list[Place], two: list[Place]) -> list[Place]:
    """Parts of one kind together, in order; those that only one side has stay as they are."""
    out: list[Place] = []
    i = j = 0
    ahead: tuple[dict[str, list[int]], ...] | None = None
    while i < len(one) and j < len(two):
        if one[i].kind == two[j].kind and one[i].is_text == two[j].is_text:
            out.append(align(one[i], two[j]))
            i, j = i + 1, j + 1
            continue
        if ahead is None:
            ahead = {}, {}
            for where, places in zip(ahead, (one, two), strict=True):
                for at, place in enumerate(places):
                    where.setdefault(place.kind, []).append(at)
        skip_one, skip_two = _distance(ahead[0], two[j].kind, i), _distance(ahead[1], one[i].kind, j)
        if skip_one == skip_two == 0:
            skip_one = skip_two = 1
        elif skip_one and (not skip_two or skip_one <= skip_two):
            skip_two = 0
        else:
            skip_one = 0
        out += one[i:i + skip_one] + two[j:j + skip_two]
        i, j = i + skip_one, j + skip_two
    return out + one[i:] + two[j:]


def _distance(where: dict[str, list[int]], kind: str, at: int) -> int:
    """How far the next part of a kind is after ``at``; 0 if there is none."""
    places = where.get(kind, [])
    following = bisect_right(places, at)
    return places[following] - at if following < len(places) else 0


def grown(wrapper: Place | None, other: Place) -> Place:
    """``wrapper`` after one more page or wrapper."""
    if wrapper is None:
        return other
    wrapper = align(wrapper, other)
    if wrapper.size() > MOST_PLACES:
        waiting = [wrapper]
        while waiting:
            place = waiting.pop()
            place.children = [c for c in place.children if c.pages > 1]
            waiting += place.children
    return wrapper


def template_lines(wrapper: Place) -> Iterator[int]:
    """Hashes of the texts that belong to the template.

    What all pages with an optional group have in common may also be one
    article that they repeat; without a slot the group isn't a template's.
    """
    for place in wrapper.children:
        always = place.pages == wrapper.pages
        if place.pages >= FEWEST_PAGES and (always or place.has_slot()):
            yield from place.lines
            yield from template_lines(place)


def main_text(source: str | None, fixed: Collection[int] = ()) -> str:
    """The text in a page's slots; ``fixed`` has the hashes of texts that belong to templates.

    Headings next to such text stay, also if every page has them. Where an
    article element holds most of the text, the rest is left out. A page with
    little text of its own is a copy and stays whole.
    """
    blocks = [(place, e, inside) for place, e, inside in elements(read_page(source or "")) if e.text is not None]
    size = lambda some: sum(len(e.text) for _, e, _ in some)
    own = [b for b in blocks if _hash(b[0], b[1].text) not in fixed] if fixed else blocks
    if 2 * size(own) < size(blocks):
        own = blocks
    elif len(own) < len(blocks):
        around = {place.rpartition("/")[0] for place, _, _ in own}
        texts = {id(e) for _, e, _ in own}
        own = [b for b in blocks if id(b[1]) in texts or b[1].tag in _HEADINGS and (b[2] or b[0].rpartition("/")[0] in around)]
    article = [b for b in own if b[2]]
    return "\n\n".join(e.text for _, e, _ in (article if 2 * size(article) > size(own) else own))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host of ``pages`` (``host``, ``html``).

    Returns ``host``, ``expression`` and ``fixed``, the hashes of the texts
    that belong to its template.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Place] = {}
        places = 0
        for batch in batches:
            for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                before = held[host].size() if host in held else 0
                held[host] = grown(held.get(host), page_wrapper(read_page(source)))
                places += held[host].size() - before
                if places > HELD_PLACES:
                    yield rows(held)
                    held, places = {}, 0
        yield rows(held)

    def rows(held: dict[str, Place]) -> pa.RecordBatch:
        packed = [pickle.dumps(w) for w in held.values()]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(packed, pa.binary())], ["host", "wrapper"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, wrapper = None, None
        for batch in batches:
            for following, packed in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True):
                if following != host and wrapper is not None:
                    yield rows({host: wrapper})
                    wrapper = None
                host, wrapper = following, grown(wrapper, pickle.loads(packed))
        if wrapper is not None:
            yield rows({host: wrapper})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in together(batches):
            wrapper = pickle.loads(batch["wrapper"][0].as_py())
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array([wrapper.expression()]), pa.array([sorted(set(template_lines(wrapper)))], pa.list_(pa.int64()))],
                ["host", "expression", "fixed"])

    parts = pages.where("html IS NOT NULL").select("host", "html").mapInArrow(read, "host string, wrapper binary")
    share = F.pmod(F.xxhash64("wrapper"), F.lit(SPREAD))
    parts = parts.repartition("host", share).sortWithinPartitions("host").mapInArrow(together, "host string, wrapper binary")
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(describe, "host string, expression string, fixed array<long>")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url and ``text``.

    White space inside a block is one space; blocks are joined by an empty
    line. Null and empty pages have an empty text; pages without a url
    count as one host; repeated rows are read each.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(url_host(F.col(url_col)), F.lit("")).alias("host"),
        F.col(html_col).cast("string").alias("html"))
    # Stored, so that Spark knows their size before it decides whether to shuffle the pages.
    spark = pages.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/wrappers-{uuid.uuid4()}"
    infer_wrappers(rows).where("size(fixed) > 0").select("host", "fixed").write.parquet(folder)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed: dict[str, frozenset[int]] = {}
            texts = []
            for i, (host, source) in enumerate(zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)):
                if host not in fixed:
                    fixed[host] = frozenset(batch["fixed"][i].as_py() or ())
                texts.append(main_text(source, fixed[host]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(spark.read.parquet(folder), "host", "left").select("id", "url", "host", "html", "fixed")
    return found.mapInArrow(extract, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
