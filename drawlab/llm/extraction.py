"""Main text of web pages, with each site's template removed.

Every page becomes a tree whose subtrees are hashed.  Spark counts on how many
pages of a host each subtree occurs; subtrees that recur on most pages of a host
are its template and are deleted; copies of one article count as one page there, or
a much copied article would be taken for template.  Elements that are no article by their kind
(menus, forms, scripts) or by what they call themselves go as well, and where a
page marks its article, only that is read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlab.llm.scratch import Scratch

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements that never hold an article's text.
JUNK = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
#: Elements that mark the article.
MAIN = frozenset(["article", "main"])
#: Words in the class, id or role of elements that are no part of the article.
JUNK_NAMES = frozenset(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo related replies respond search share sharing sidebar skip social "
    "sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: An element's start ends an open element of these kinds, if that is nearer than the limits.
_CELLS, _ITEMS = frozenset(["td", "th"]), frozenset(["dd", "dt"])
ENDS_OPEN = {"li": frozenset(["li"]), "td": _CELLS, "th": _CELLS, "tr": frozenset(["tr"]), "dd": _ITEMS, "dt": _ITEMS, "option": frozenset(["option"])}
LIMITS = frozenset("article aside body div dl html main menu nav ol section table ul".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)""", re.I)
_MODULUS, _STEP = (1 << 61) - 1, 1_000_003


_BESIDE = re.compile("(with|has|no)[_-]")


class Element(NamedTuple):
    tag: str
    attributes: str
    begin: int  # of the text pieces below it
    end: int


class Page(NamedTuple):
    pieces: list[str]  # text between tags, as written
    block: list[int]  # the block that each piece belongs to
    elements: list[Element]

    def hashes(self) -> list[int]:
        """A hash of every block element's subtree: its kind and all text below it;
        0 for those without text and for elements within a line."""
        total, power = [0], [1]
        for piece in self.pieces:
            total.append((total[-1] * _STEP + _text_hash(piece)) % _MODULUS)
            power.append(power[-1] * _STEP % _MODULUS)
        return [
            (total[e.end] - total[e.begin] * power[e.end - e.begin] + _text_hash(e.tag)) % _MODULUS if e.end > e.begin and e.tag in BLOCKS else 0
            for e in self.elements
        ]


def _text_hash(text: str) -> int:
    """The same in every process, unlike hash()."""
    raw = text.encode("utf-8", "surrogatepass")
    return int.from_bytes(raw, "little") % _MODULUS + len(raw)


def parse(page: str) -> Page:
    """Read markup, however broken, into text pieces and elements.

    Unclosed elements end with their parents, surplus end tags are passed over,
    and a new paragraph ends an open one.
    """
    pieces: list[str] = []
    blocks: list[int] = []
    done: list[Element] = []
    open_: list[tuple[str, str, int]] = []
    at, block = 0, 0

    def close(depth: int) -> None:
        while len(open_) > depth:
            tag, attributes, begin = open_.pop()
            done.append(Element(tag, attributes, begin, len(pieces)))

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            blocks.append(block)

    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            block += 1
        elif tag == "br":
            add(" ")
        if found[1] or found[4]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == tag:
                    close(depth)
                    break
            continue
        ends = ENDS_OPEN.get(tag) or (frozenset(["p"]) if tag in BLOCKS else None)
        if ends:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] in ends:
                    close(depth)
                    break
                if open_[depth][0] in LIMITS:
                    break
        attributes = found[3] or found[6] or ""
        if tag in VOID:
            continue
        open_.append((tag, attributes, len(pieces)))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>|\Z", re.I).search(page, at)
            add(page[at : end.start()])
            at = end.end()
            close(len(open_) - 1)
            block += tag in BLOCKS
    add(page[at:])
    close(0)
    return Page(pieces, blocks, done)


def _names(attributes: str, whole: bool = False) -> set[str]:
    """Class names and ids, cut into their parts unless ``whole``.  A name that only
    says what else is on the page, such as with-sidebar, is left out."""
    names = {w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}
    return names if whole else {part for name in names if not _BESIDE.match(name) for part in re.split("[_-]+", name)}


def _visible(page: Page) -> list[int]:
    """Up to each piece, how many characters of text there are outside of scripts and the like."""
    lengths = [0 if p.isspace() else len(p) for p in page.pieces]
    for e in page.elements:
        if e.tag in RAW:
            lengths[e.begin : e.end] = [0] * (e.end - e.begin)
    return [0, *accumulate(lengths)]


def main_text(page: Page, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one to a line, without the subtrees in ``template``."""
    size = len(page.pieces)
    kept, inside = bytearray(b"\1") * size, bytearray(size)
    hashes = page.hashes() if template else None
    visible: list[int] = []
    articles = [e for e in page.elements if e.tag in MAIN and not _names(e.attributes) & COMMENT_NAMES]
    for number, e in enumerate(page.elements):
        if e.begin == e.end:
            continue
        junk = e.tag in JUNK or hashes is not None and hashes[number] != 0 and hashes[number] in template
        if not junk and e.attributes and e.tag not in ("html", "body"):
            names = _names(e.attributes, whole=e.tag == "p")
            junk = bool(names & COMMENT_NAMES) if e.tag in MAIN else bool(names & JUNK_NAMES)
            junk = junk and not any(e.begin <= a.begin and a.end <= e.end for a in articles if a is not e) or bool(_HIDDEN.search(e.attributes))
        if not junk and e.tag == "header":
            junk = not any(a.begin <= e.begin and e.end <= a.end for a in articles)
        if e.tag == "form":  # some pages are one form
            visible = visible or _visible(page)
            junk = junk and 2 * (visible[e.end] - visible[e.begin]) <= visible[-1]
        if junk:
            kept[e.begin : e.end] = bytes(e.end - e.begin)
    for a in articles:
        inside[a.begin : a.end] = b"\1" * (a.end - a.begin)
    if any(k and i and not p.isspace() for k, i, p in zip(kept, inside, page.pieces)):
        kept = bytearray(k & i for k, i in zip(kept, inside))
    lines: dict[int, list[str]] = {}
    for keep, block, piece in zip(kept, page.block, page.pieces):
        if keep:
            lines.setdefault(block, []).append(piece)
    texts = (" ".join(html.unescape("".join(x)).split()) for x in lines.values())
    return "\n".join(t for t in texts if t)


def host_of(url: Column) -> Column:
    """The lower-cased host of an address; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which articles of a host each subtree stands beside or in; subtree 0 has all articles."""
    for batch in batches:
        seen: set[tuple[str, int, int]] = set()
        for host, markup in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = parse(markup.as_py() or "")
            article = _text_hash(main_text(page))
            seen.update((host, h, article) for h in {0, *page.hashes()})
        hosts, subtrees, articles = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(subtrees, pa.int64()), pa.array(articles, pa.int64())], ["host", "subtree", "article"])


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text", share: float = 0.5,
                 least_pages: int = 10) -> DataFrame:
    """``pages`` with each page's main text in ``text_column``, which replaces a
    column of that name.

    A subtree is template if it occurs on more than ``share`` of its host's
    pages and on ``least_pages`` at least, where pages with the same article
    text count once.  Pages without a host form one site.
    A null or empty page has an empty text.  Character references are decoded,
    white space within a block becomes one space, and blocks stand on lines of
    their own.  Nothing else is dropped or cut.
    """
    scratch, host = Scratch(pages.sparkSession, "extract"), host_of(F.col(url_column).cast("string"))
    counted = pages.select(host.alias("host"), F.col(html_column).cast("string").alias("html")).mapInArrow(_subtrees, "host string, subtree long, article long").distinct()
    counted = counted.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(f"pages >= {least_pages}")
    counted = scratch.table("recurring", counted)
    whole = counted.where("subtree = 0").select("host", F.col("pages").alias("whole"))
    template = counted.where("subtree <> 0").join(whole, "host").where(F.col("pages") > share * F.col("whole"))
    template = scratch.table("template", template.groupBy("host").agg(F.collect_set("subtree").alias("subtrees")).select(F.struct("host", "subtrees").alias("_site")))

    @F.arrow_udf("string")
    def text(markup: pa.Array, subtrees: pa.Array) -> pa.Array:
        return pa.array((main_text(parse(m.as_py() or ""), frozenset(s.as_py() or ())) for m, s in zip(markup, subtrees)), pa.string())

    kept = [c for c in pages.columns if c != text_column]
    out = text(F.col(html_column).cast("string"), F.col("_site.subtrees")).alias(text_column)
    return pages.join(template, host == F.col("_site.host"), "left").select(*kept, out)
