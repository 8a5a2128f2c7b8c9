"""Main text of web pages by tag-path ratios.

A page's text blocks are grouped by their path of tags and classes from the root.  Every path gets a
score from its unlinked text per occurrence and its punctuation.  The deepest path that holds most of
the page's score is the container of the main text.  What is nested in it shares its score; paths
elsewhere count when their own score, or that of a path next to them, stands out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content, elements that stand inside a line of text, and elements whose text is never shown as such.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
HIDDEN = set("script style noscript template iframe svg button select textarea title head object".split())
#: What a page's head may hold; anything else starts the body.
IN_HEAD = set("title base link meta style script noscript template".split())
#: Elements that often hold the main text, and what their text counts for more.
MAIN, BONUS = {"article", "main"}, 2
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Parts of a running text, which are never its container.
PARTS = HEADINGS | set("p ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption section header hgroup address details summary".split())
#: Elements and words in class, id or role that mark what surrounds the main text.
AROUND = set("nav footer aside dialog menu".split())
AROUND_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disclaimer footer "
    "menu modal nav navbar navigation newsletter notice popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: A mark is taken for wrong from this part of the page's unlinked text: a name or element of its own, and a form or a longer name with such a word.
CLEAR, VAGUE = 0.9, 0.3
#: Words that mark what readers wrote, also within longer names.
READERS = set("comment comments".split())
#: Elements of running text, which a word within a longer name never marks.
TEXT = HEADINGS | set("p blockquote pre li dd dt td th figcaption".split())
#: Text under a longer name with another such word is kept from this part of the best path's score.
DOUBTED = 0.04
#: The container has at least this part of the page's score.
CONTAINED = 0.75
#: The least part of the best path's score for paths outside of the container, and for loose text inside it.
THRESHOLD, LOOSE = 0.2, 0.02
#: Paths with at least so many blocks and this part of linked text are lists of links.
LINKS, LINKED = 3, 0.6


class _Path:
    """A path of tags and classes, with its place in the page's list of paths and the sums over its blocks."""

    def __init__(self, parent: int, tag: str, limit: float, main: bool) -> None:
        self.parent, self.tag, self.limit, self.main = parent, tag, limit, main
        self.around = self.doubted = False
        self.plain = self.linked = self.marks = self.times = 0

    def score(self) -> float:
        return self.plain / self.times * (1 + self.marks / self.times) if self.times else 0.0


class _Blocks(HTMLParser):
    """Collects every text block as its path and its pieces ``(path, linked, text)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = [_Path(-1, "", 0.0, False)]
        self.known: dict[tuple, int] = {}
        #: Open elements: tag, path, whether inside a link, whether hidden, and the path of the block around.
        self.open: list[tuple[str, int, bool, bool, int]] = []
        #: How often each tag is open, and where the page's head is.
        self.times_open: Counter[str] = Counter()
        self.blocks: list[tuple[int, list[tuple[int, bool, str]]]] = []
        self.pieces: list[tuple[int, bool, str]] = []
        self.block = 0

    def end_block(self) -> None:
        if self.pieces:
            self.blocks.append((self.block, self.pieces))
        self.pieces = []

    def close_from(self, place: int) -> None:
        self.times_open.subtract(tag for tag, *_ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.times_open["head"] and tag not in IN_HEAD and tag != "head":  # its end tag may be left out
            self.close_from(next(i for i, (name, *_) in enumerate(self.open) if name == "head"))
        if tag not in INLINE:
            self.end_block()
            while tag not in VOID and any(t == "p" for t, *_ in self.open[-4:]):  # a new block ends an open paragraph
                self.close_from(len(self.open) - 1)
            if tag == "li" and self.open and self.open[-1][0] == "li":
                self.close_from(len(self.open) - 1)
        if tag in VOID:
            return
        _, parent, linked, hidden, block = self.open[-1] if self.open else ("", 0, False, False, 0)
        path = parent if hidden else self.path_of(parent, tag, dict(attrs))
        self.open.append((tag, path, linked or tag == "a", hidden or tag in HIDDEN, block if tag in INLINE else path))
        self.times_open[tag] += 1

    def path_of(self, parent: int, tag: str, attrs: dict[str, str | None]) -> int:
        inside_main = self.paths[parent].main
        names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role")).lower().split()
        limit, words = 0.0, set(re.findall("[a-z]+", " ".join(names)))
        doubted = not (tag in INLINE or tag in TEXT or AROUND_WORDS.isdisjoint(words))
        if tag in AROUND or (tag == "header" and not inside_main) or not AROUND_WORDS.isdisjoint(names):
            limit = CLEAR
        elif tag == "form" or (doubted and not READERS.isdisjoint(words)):
            limit = VAGUE
        if tag in ("html", "body"):
            limit, doubted = 0.0, False
        if tag in INLINE and not limit:
            return parent
        key = (parent, tag, attrs.get("class"), limit, doubted)
        if key not in self.known:
            self.known[key] = len(self.paths)
            self.paths.append(_Path(parent, tag, limit, inside_main or tag in MAIN))
            self.paths[-1].doubted = doubted
        return self.known[key]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1) if self.times_open[tag] else ():
            if self.open[i][0] == tag:
                self.close_from(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        _, path, linked, hidden, block = self.open[-1] if self.open else ("", 0, False, False, 0)
        if hidden:
            return
        if not self.pieces:
            self.block = block
        self.pieces.append((path, linked, data))


def _summed(paths: list[_Path], own: list[float]) -> list[float]:
    """Per path, the sum over itself and all paths below it."""
    total = own[:]
    for i in range(len(paths) - 1, 0, -1):
        total[paths[i].parent] += total[i]
    return total


def _leave_out_surroundings(page: _Blocks) -> None:
    """Sets ``around`` on marked paths and all below them, unless a mark covers so much text that it must be wrong.

    A mark that is part of a longer name leaves nothing out by itself: ``doubted`` paths need a better score.
    """
    plain = [0.0] * len(page.paths)
    for _, pieces in page.blocks:
        for path, linked, data in pieces:
            plain[path] += 0 if linked else len("".join(data.split()))
    for limit in (CLEAR, VAGUE):
        held = _summed(page.paths, [0.0 if path.around else n for path, n in zip(page.paths, plain)])
        for path, n in zip(page.paths[1:], held[1:]):
            path.around |= page.paths[path.parent].around or (path.limit == limit and n <= limit * held[0])
    for path, n in zip(page.paths[1:], held[1:]):
        path.doubted = page.paths[path.parent].doubted or (path.doubted and n <= VAGUE * held[0])


def _container(paths: list[_Path]) -> int:
    """The deepest path with most of the page's score that is more than a part of a text."""
    total = _summed(paths, [path.score() * path.times * (BONUS if path.main else 1) for path in paths])
    best = max((i for i in range(len(paths)) if total[i] >= CONTAINED * total[0]), default=0) if total[0] else 0
    while paths[best].tag in PARTS:
        best = paths[best].parent
    around = best
    while around > 0 and paths[around].tag not in MAIN:
        around = paths[around].parent
    return around if around > 0 else best


def _chosen(paths: list[_Path]) -> list[bool]:
    """Whether each path belongs to the main text."""
    container = _container(paths)
    above, at = set(), container
    while at >= 0:
        above.add(at)
        at = paths[at].parent
    scores = [path.score() for path in paths]
    best, near = max(scores), defaultdict(float)
    for path, score in zip(paths, scores):
        near[path.parent] = max(near[path.parent], score)
    inside, part, chosen = [False] * len(paths), [False] * len(paths), []
    for i, path in enumerate(paths):
        inside[i] = i == container or (i > 0 and inside[path.parent])
        part[i] = i != container and (path.tag in PARTS or (i > 0 and part[path.parent]))
        links = path.linked > LINKED * (path.linked + path.plain)
        if path.tag in HEADINGS and (inside[i] or (path.tag == "h1" and path.parent in above and not links)):
            chosen.append(not path.doubted or scores[i] >= LOOSE * best)
        elif path.doubted:
            chosen.append(not links and scores[i] >= DOUBTED * best)
        elif inside[i]:
            chosen.append(not (links and path.times >= LINKS) and (part[i] or scores[i] >= LOOSE * best))
        else:
            chosen.append(not links and near[path.parent] >= THRESHOLD * best)
    return chosen


def main_text(html: str) -> str:
    """The main text of one page: its blocks in page order, one per line."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    _leave_out_surroundings(page)
    blocks = []
    for at, pieces in page.blocks:
        pieces = [piece for piece in pieces if not page.paths[piece[0]].around]
        if text := " ".join("".join(data for _, _, data in pieces).split()):
            path, linked = page.paths[at], sum(len(data) for _, link, data in pieces if link)
            path.linked += linked
            path.plain += max(0, len(text) - linked)
            path.marks += len(re.findall(r"[.,;:!?]", text))
            path.times += 1
            blocks.append((at, text))
    chosen = _chosen(page.paths)
    return "\n".join(text for at, text in blocks if chosen[at])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        lengths = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), lengths], ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code points).

    Character references are decoded and white space inside a block becomes one space.  A null or
    empty page, or one without main text, gives an empty text.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return rows.mapInArrow(_extract, "id long, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
