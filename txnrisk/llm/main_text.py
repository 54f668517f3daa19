"""The main text of web pages, by two passes of rules over their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load
from txnrisk.session import ship_package

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he his at are this have from or an they which you were "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er hat aus bei sind noch nach "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son "
    "el los las del y por con una su para es al lo como más o pero sus le ha me si sin sobre este".split()
)
# A tag ends at the first > outside of a quoted value, and only = opens one; a quote that no
# white space, slash or > follows at its end is a stray one.  Possessive parts never look back.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')(?=[\s/>])|[^>])*+)>""", re.S
)
_OPENING = re.compile("<[A-Za-z/!?]")
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")

RAW = frozenset("script style noscript template textarea title iframe object svg math canvas".split())
CHROME = frozenset("head nav footer aside form menu dialog button select fieldset".split())
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert newsletter subscribe subscription popup modal overlay sidebar aside complementary menu nav navbar navigation "
    "breadcrumb breadcrumbs footer contentinfo masthead comment comments disqus respond share sharing social related recommended "
    "recommendations widget search pagination pager toolbar".split()
)
# Texts of others: a thread or an advert may well be longer than the article.
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr "
    "comment comments disqus respond".split()
)
# In a class such as has-sidebar or share-enabled the name tells the state of the page, not what the element holds.
STATE_STARTS = frozenset("has no not with without".split())
STATE_ENDS = frozenset("enabled disabled free".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul aside dialog head".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"), "option": ("option",)}
MAIN = ("article", "main")


@dataclass(eq=False)
class Cover:
    """An element named like a menu, notice, advert or the like, and which of ``MAIN`` it contains."""

    foreign: bool
    holds: set[str] = field(default_factory=set)
    chars: int = 0


@dataclass
class Block:
    """A run of text between block tags; ``section`` numbers the article it stands in, 0 outside.

    ``covers`` are the elements around it whose names speak against main text.
    """

    section: int
    heading: int  # 1 to 6, 0 for none
    covers: tuple[Cover, ...] = ()
    text: list[str] = field(default_factory=list)
    link_chars: int = 0


def _cover(tag: str, attributes: str) -> Cover | None:
    """What the element's names say against its text, if anything."""
    if tag in ("html", "body", *MAIN) or "=" not in attributes:
        return None
    found = set()
    for name in " ".join("".join(names) for names in _NAMES.findall(attributes)).split():
        parts = [part.lower() for part in _PART.findall(name)]
        if len(parts) > 1 and (parts[0] in STATE_STARTS or parts[-1] in STATE_ENDS):
            continue
        found.update(CHROME_NAMES.intersection(parts))
    return Cover(bool(found & FOREIGN_NAMES)) if found else None


def _uncovered(blocks: list[Block], main_outside: bool) -> list[Block]:
    """The blocks without those under a cover that holds.

    A cover does not hold around a ``main`` element.  Where no article stands outside of
    all covers, it does not hold around most of the page's text either, nor around an
    article unless the cover's own name is that of texts of others.
    """
    total = 0
    for block in blocks:
        size = sum(len(text.strip()) for text in block.text)
        total += size
        for cover in block.covers:
            cover.chars += size

    def stands(cover: Cover) -> bool:
        if "main" in cover.holds:
            return False
        most = cover.chars > (0.9 if cover.foreign else 0.5) * total
        return main_outside or not (most or ("article" in cover.holds and not cover.foreign))

    return [block for block in blocks if not any(stands(cover) for cover in block.covers)]


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks outside menus, forms, notices, adverts and the like, in order."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, int, tuple[Cover, ...]]] = []  # name, whether its text is left out, section, covers
    sections, at, current, main_outside = 0, 0, None, False
    links, depth, unclosed, last = 0, Counter(), set(), page.rfind(">") + 1

    def add(text: str) -> None:
        nonlocal current
        if not text or (open_tags and open_tags[-1][1]):
            return
        if current is None:
            if text.isspace():
                return
            section, covers = open_tags[-1][2:] if open_tags else (0, ())
            current = Block(section, max((int(name[1]) for name, *_ in open_tags[-3:] if re.fullmatch("h[1-6]", name)), default=0), covers)
            blocks.append(current)
        current.text.append(text)
        if links:
            current.link_chars += len(text.strip())

    def close(upto: int) -> None:
        nonlocal links
        links -= sum(name == "a" for name, *_ in open_tags[upto:])
        depth.subtract(name for name, *_ in open_tags[upto:])
        del open_tags[upto:]

    while found := _TOKEN.search(page, at, last):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            current = None
        if found[1]:
            if depth[tag]:
                close(max(i for i, open_tag in enumerate(open_tags) if open_tag[0] == tag))
            continue
        if tag in RAW:
            end = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if not end:
                unclosed.add(tag)
            at = end.end() if end else len(page) if tag in ("script", "style") else at
            continue
        if tag == "br":
            add("\n")
        if tag in VOID:
            continue
        ends = ("p",) if tag in BLOCKS else ()
        for i in range(len(open_tags) - 1, -1, -1) if tag in BLOCKS or tag in CLOSES else ():
            name = open_tags[i][0]
            if name in ends or name in CLOSES.get(tag, ()):
                close(i)
                break
            if name in BLOCKS and name != "p":
                break
        _, hidden, section, covers = open_tags[-1] if open_tags else ("", False, 0, ())
        if tag in MAIN and not hidden:
            main_outside = main_outside or not covers
            for cover in covers:
                cover.holds.add(tag)
        if tag in MAIN and not section:
            sections += 1
            section = sections
        hidden = hidden or tag in CHROME or (tag == "header" and not section)
        cover = None if hidden else _cover(tag, found[3])
        open_tags.append((tag, hidden, section, (*covers, cover) if cover else covers))
        links += tag == "a"
        depth[tag] += 1
    rest = _OPENING.search(page, at)  # a tag that never ends
    add(page[at : rest.start()] if rest else page[at:])
    return _uncovered(blocks, main_outside)


def _stop_words(text: str) -> tuple[int, int]:
    """How many stop words and how many words a text has."""
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def _first_pass(blocks: list[tuple[Block, str]]) -> list[bool | None]:
    """Whether each block is main text by its own length, links and stop words; None if that is open.

    Where the long blocks have hardly any known stop words, the page is in another
    language, and a long block with few links is main text.
    """
    counts = [_stop_words(text) if len(text) >= 70 and b.link_chars <= 0.5 * len(text) else None for b, text in blocks]
    known = [c for c in counts if c]
    other_language = sum(stops for stops, _ in known) < 0.1 * sum(n for _, n in known)
    labels: list[bool | None] = []
    for (block, text), count in zip(blocks, counts, strict=True):
        if block.link_chars > 0.5 * len(text):
            labels.append(False)
        elif count and count[1] and (count[0] >= 0.2 * count[1] or (other_language and block.link_chars <= 0.2 * len(text))):
            labels.append(True)
        else:
            labels.append(None)
    return labels


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, white space made single, joined by empty lines.

    First each block is judged alone.  Blocks that stay open, short ones above
    all, then take the label of the nearest decided block of their article; the
    better label wins a tie, and headings look ahead only.  An article without a block
    decided as good keeps all its open ones.  Where a page marks its article, text outside is left out,
    but for a main heading right above an article that has none.
    """
    blocks = [(b, text) for b in text_blocks(page or "") if (text := " ".join(html.unescape("".join(b.text)).split()))]
    first = next((i for i, (b, _) in enumerate(blocks) if b.section), None)
    if first is not None:
        titled = any(b.heading == 1 for b, _ in blocks if b.section)
        if first and not titled and blocks[first - 1][0].heading == 1:
            blocks[first - 1][0].section = blocks[first][0].section  # the title right above the article
        blocks = [(b, text) for b, text in blocks if b.section]
    labels = _first_pass(blocks)
    kept = []
    for section in dict.fromkeys(b.section for b, _ in blocks):
        own = [i for i, (b, _) in enumerate(blocks) if b.section == section]
        if not any(labels[i] for i in own):
            kept += [i for i in own if labels[i] is None]
            continue
        before, after, last = {}, {}, None
        for i in own:
            last = i if labels[i] is not None else last
            before[i] = last
        last = None
        for i in reversed(own):
            last = i if labels[i] is not None else last
            after[i] = last
        for i in own:
            near = [k for k in ((after[i],) if blocks[i][0].heading and after[i] is not None else (before[i], after[i])) if k is not None]
            least = min((abs(k - i) for k in near), default=0)
            if any(labels[k] for k in near if abs(k - i) == least):
                kept.append(i)
    return "\n\n".join(blocks[i][1] for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages(page_id, url, html)``: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    The whole html is read.  A null or empty page, or one without main text, has an empty text.
    """
    ship_package(pages.sparkSession)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [main_text(page) for page in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(load(spark, data_dir, "pages"))
