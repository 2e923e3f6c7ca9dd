"""Main text of web pages by two passes of rules over their text blocks.

The first pass decides blocks that are clear from where they stand, their
share of link text, their length and their density of stop words. The second
gives each short or doubtful block the label of its nearest decided neighbours;
an article or main element around it counts in its favour, but never against
the blocks outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmill.llm.texts import map_texts

LINK_SHARE = 0.5
LONG_BLOCK = 70  # characters
STOP_WORD_SHARE = 0.3

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was were which who will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im in ist mit
    nach nicht oder sich sie sind so und von war wie wir zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que
    qui sa se son sur un une vous
    al como con de del el ella en entre es esta este fue ha la las lo los más mi no o para pero por que se ser sin
    su sus un una y""".split()
)

# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
BLOCKS = frozenset(
    """address article aside blockquote body button caption center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Elements that hold other blocks; the rest may be left open.
HOLDERS = BLOCKS - set("body dd dt h1 h2 h3 h4 h5 h6 hr html li option p td th tr".split())
FURNITURE = frozenset("aside button footer form menu nav".split())
# Names of classes, ids and roles for menus, notices, adverts and readers' comments, whole or as the
# last part of a name; those of comments also as the first.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies disclaimer disqus footer menu nav navbar navigation newsletter notice
    notices pagination popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
LEADING_MARKS = frozenset("ad advert comment comments cookie".split())
UNMARKED = frozenset("has hide no not with without".split())  # what a name with these first says about the page
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def is_marked(attributes: str) -> bool:
    """Whether an element's class, id or role names a menu, notice, advert or comments."""
    for groups in NAMES.findall(attributes):
        for name in "".join(groups).lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] not in UNMARKED and (parts[-1] in MARKS or parts[0] in LEADING_MARKS):
                return True
    return False


@dataclass
class Block:
    """Text between block elements with what the rules look at."""

    text: str
    linked: int  # characters inside links
    main: tuple[int, ...]  # numbers of the article and main elements around it, innermost last
    furniture: frozenset[int]  # numbers of the menus, notices, forms and the like around it

    def label(self) -> bool | None:
        """Whether this is main text, or None if its surroundings must tell."""
        if self.furniture or self.linked > LINK_SHARE * len(self.text):
            return False
        if len(self.text) < LONG_BLOCK:
            return None
        words = re.findall(r"[^\W\d_]+", self.text.lower())
        dense = sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * max(1, len(words))
        # Long text with few known stop words may be in another language; an article vouches for it.
        return True if dense or self.main else None


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space made single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = in_link = mains = marks = 0
    holders: list[tuple[str, tuple[int, ...], frozenset[int]]] = [("", (), frozenset())]

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, *holders[-1][1:]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len("".join(html.unescape(text).split()))

    end = 0
    for match in TOKEN.finditer(page):
        if match.start() > end:
            add(page[end : match.start()])
        end = match.end()
        closing, name = match[2], (match[3] or "").lower()
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        close()
        in_link = 0
        if holders[-1][0] == "p" or not closing and holders[-1][0] == name and name not in HOLDERS:
            holders.pop()  # left open until now
        marked = not closing and is_marked(match[4] or "")
        if name not in HOLDERS and not marked and not closing:
            continue
        if closing:
            for depth in range(len(holders) - 1, 0, -1):
                if holders[depth][0] == name:
                    del holders[depth:]
                    break
        else:
            _, main, furniture = holders[-1]
            # A header inside an article holds its title; elsewhere it is the site's.
            if name in FURNITURE or name == "header" and not main or marked:
                marks += 1
                furniture = furniture | {marks}
            if name in ("article", "main"):
                mains += 1
                main = (*main, mains)
            holders.append((name, main, furniture))
    add(page[end:])
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The main text of a page: its kept blocks, separated by empty lines."""
    blocks = page_blocks(page or "")
    labels = [b.label() for b in blocks]
    while True not in labels:
        # A form or marked element around most of the page's text is the page itself.
        sizes = Counter()
        for block in blocks:
            sizes.update(dict.fromkeys(block.furniture, len(block.text)))
        whole = [mark for mark, size in sizes.items() if 2 * size > sum(len(b.text) for b in blocks)]
        if not whole:
            break
        for block in blocks:
            block.furniture -= {min(whole)}
        labels = [b.label() for b in blocks]
    # Short blocks belong to an article with longer text; without longer text anywhere, to any article.
    filled = {number for b, label in zip(blocks, labels) if label for number in b.main}
    if True not in labels:
        filled = {number for b in blocks for number in b.main}
    labels = [True if label is None and b.main and b.main[-1] in filled else label for b, label in zip(blocks, labels)]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept = []
    before, following = None, 0
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            while following < len(decided) and decided[following] < i:
                following += 1
            after = decided[following] if following < len(decided) else None
            near = [(abs(i - j), not labels[j]) for j in (before, after) if j is not None]
            # The nearer neighbour decides, or inside an article either one that is main text.
            # Main text wins a tie, and a page without decided blocks is kept.
            label = not near or not min(near)[1] or bool(block.main) and not all(other for _, other in near)
        else:
            before = i
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every whole page.

    Null and empty pages, and pages without main text, give an empty text.
    Repeated rows keep their own rows; other columns are ignored.
    """

    def work(page_sources: list[str | None]) -> list:
        texts = [main_text(p) for p in page_sources]
        return [texts, [len(t) for t in texts]]

    return map_texts(pages, "html", ["page_id", "url"], "text string, n_chars bigint", work)
