"""Main text of web pages, by rules over text blocks in two passes.

The first pass decides blocks that speak for themselves.  Menus, footers,
forms, adverts, notices and reader comments are named by their elements and
classes, or consist of links.  Running text is long enough and has the usual
share of stop words.  The second pass decides the blocks left open: a heading
goes with the text below it, and anything else, such as a one-word paragraph,
with its nearest decided neighbour.

Names can mislead: a wrapper of the whole page may be called ``has-sidebar``, or be
a form.  So an element that holds a heading and most of the page's running text is
taken for its body, whatever its name, and only what stands inside is judged.

Text inside and outside ``<article>`` and ``<main>`` is measured alike.  These
elements only tip the balance where no block beside an open one is decided.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that the
    their there they this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einem einen er es für hat ich im ist mit nach nicht
    noch nur oder sich sie sind so um und von war wie wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui
    sa se ses son sont sur un une vous
    al como con del el ella en era es esta este fue ha las lo los más muy no o para pero por que se sin su sus también
    una uno y ya""".split()
)
#: Elements whose content is no text of the page.
RAW = frozenset("script style template textarea title noscript iframe svg math object canvas audio video select button option".split())
#: Elements that hold something beside the article.
ASIDE = frozenset("nav footer aside form menu dialog header".split())
#: Class, id and role words that say the same.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    notification outbrain pagination popup promo promotion related reply replies respond search share sharing sidebar
    signup social sponsor sponsored subscribe subscription taboola toolbar widget""".split()
)
COMMENT_WORDS = frozenset("comment comments disqus reply replies respond".split())
#: Elements that end the block before them.
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())

LONG_CHARS, STOP_SHARE, LINK_SHARE = 60, 0.12, 0.4

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*+>|<[!?][^>]*+>""", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
_WORD = re.compile(r"\w+")


@dataclass
class Block:
    """One block of text: its pieces, the characters of them inside links, and where it stands."""

    place: str
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    heading: str = ""
    mark: int = 0

    @property
    def is_prose(self) -> bool:
        """Whether this is running text: long enough, not of links, and with the usual share of stop words."""
        if len(self.text) < LONG_CHARS or self.is_links:
            return False
        words = _WORD.findall(self.text.lower())
        return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words)

    @property
    def is_links(self) -> bool:
        return self.linked > LINK_SHARE * len(self.text)


@dataclass
class Mark:
    """An element that its name or class calls something beside the article, with what it and those inside it hold."""

    around: int
    of_comments: bool = False
    prose: int = 0
    headings: set[str] = field(default_factory=set)


def _place(name: str, attributes: str, around: str) -> str:
    """Where the content of an element stands for certain: ``article``, ``aside``, ``hidden`` or ``page``."""
    if around in ("hidden", "aside"):
        return around
    if _HIDDEN.search(attributes):
        return "hidden"
    if name in ("aside", "footer"):
        return "aside"
    return "article" if name in ("article", "main") else around


def _marked(name: str, attributes: str, place: str, mark: int, marks: list[Mark]) -> int:
    """The innermost mark that holds for the content of an element; a new one is added to ``marks``."""
    if name in ("html", "body"):
        return mark
    words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[\W_]+", "".join(x or "" for x in m.groups()).lower())}
    of_comments = bool(words & COMMENT_WORDS)
    if not of_comments:
        if name in ("article", "main"):
            # An article is one wherever it stands, except among reader comments.
            return mark if marks[mark].of_comments else 0
        if not (name in ASIDE or words & ASIDE_WORDS) or name == "header" and place == "article":
            return mark
    marks.append(Mark(mark, of_comments or marks[mark].of_comments))
    return len(marks) - 1


def _believed(blocks: list[Block], marks: list[Mark]) -> list[bool]:
    """Whether the content of each mark stands beside the article.

    One that holds a heading and most of the running text is the body of the
    page, unless a mark around it is believed.  Reader comments may well be
    longer than the article, so there it takes the main heading.
    """
    for block in blocks:
        if block.place in ("article", "page"):
            marks[block.mark].prose += len(block.text) if block.is_prose else 0
            marks[block.mark].headings |= {block.heading} - {""}
    for mark in reversed(marks[1:]):
        marks[mark.around].prose += mark.prose
        marks[mark.around].headings |= mark.headings
    believed = [False]
    for mark in marks[1:]:
        holds_heading = "h1" in mark.headings if mark.of_comments else bool(mark.headings)
        believed.append(believed[mark.around] or not (holds_heading and 2 * mark.prose > marks[0].prose))
    return believed


def split_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space and character references resolved."""
    # A tag that the end of the page cuts off is no text, and looking for its end from every "<" would take long.
    whole = page.rfind(">") + 1
    page = page[:whole] + _CUT_TAG.split(page[whole:], maxsplit=1)[0]
    blocks, open_elements, links, at = [Block("page")], [("", "page", 0)], 0, 0
    marks = [Mark(0)]

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            blocks[-1].pieces.append(text)
            if links:
                blocks[-1].linked += len(text.strip())

    while True:
        tag = _TAG.search(page, at)
        add(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            blocks[-1].pieces.append(" ")
        elif tag[1]:
            if name == "a":
                links = max(0, links - 1)
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif name in RAW:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif name not in VOID:
            if name == "a":
                links = 1
            if name in SELF_CLOSING and open_elements[-1][0] == name:
                open_elements.pop()
            place = _place(name, tag[3], open_elements[-1][1])
            open_elements.append((name, place, _marked(name, tag[3], place, open_elements[-1][2], marks)))
        if name in BLOCKS or open_elements[-1][1:] != (blocks[-1].place, blocks[-1].mark):
            if name in BLOCKS:
                links = 0
            name, place, mark = open_elements[-1]
            blocks.append(Block(place, heading=name if name in HEADINGS else "", mark=mark))
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    blocks = [b for b in blocks if b.text]
    believed = _believed(blocks, marks)
    for block in blocks:
        if believed[block.mark] and block.place != "hidden":
            block.place = "aside"
    return blocks


def _decide(block: Block) -> bool | None:
    """First pass: whether a block is main text, or None where it does not say."""
    if block.place not in ("article", "page"):
        return False
    if block.is_links:
        # Links alone are a menu, but a heading may link to its own page.
        return None if block.heading else False
    return True if block.is_prose else None


def _settle(blocks: list[Block], otherwise: bool) -> list[bool]:
    """Second pass: whether each block is main text; ``otherwise`` counts where none is decided."""
    labels = [_decide(b) for b in blocks]
    following, has_text, after, below = [], [], None, False
    for i in range(len(blocks) - 1, -1, -1):
        following.append(after)
        has_text.append(below)
        after = after if labels[i] is None else i
        below = bool(labels[i]) or below and not blocks[i].heading
    settled, before = [], None
    for i, (block, after, below) in enumerate(zip(blocks, reversed(following), reversed(has_text))):
        if labels[i] is not None:
            before = i
            settled.append(labels[i])
        elif block.heading and below:
            settled.append(True)
        else:
            decided = [j for j in (before, after) if j is not None]
            nearest = min((abs(j - i) for j in decided), default=0)
            # Between main text and something else at the same distance, a block counts as main text.
            settled.append(any(labels[j] for j in decided if abs(j - i) == nearest) if decided else otherwise and not block.is_links)
    return settled


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by line breaks.

    A null or empty page, and one without main text, gives an empty text.
    """
    blocks = split_blocks(page or "")
    kept: list[int] = []
    for place in ("article", "page"):
        # Neighbours count within the article, or within the rest of the page.
        own = [i for i, b in enumerate(blocks) if b.place == place]
        kept += [i for i, main in zip(own, _settle([blocks[i] for i in own], otherwise=not kept)) if main]
    return "\n".join(blocks[i].text for i in sorted(kept))


def with_main_text(pages: DataFrame, markup: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``, which is replaced if it exists."""

    @F.arrow_udf("string")
    def extract(rows: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py()) for x in rows), pa.string())

    return pages.withColumn(name, extract(F.col(markup)))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page in ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
