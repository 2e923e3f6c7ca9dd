"""Markdown to HTML or plain text, as Column expressions.

The renderer covers the subset that forum comments use: spoiler spans,
paragraphs, headings, block quotes, flat lists, strong, emphasis,
strike-through, inline code, links and ``^`` superscript. Anything else stays
as escaped text. It is an ordered chain of ``regexp_replace`` calls, so it runs
inside Spark's generated code with no Python worker.

Spoilers are rewritten first, into private placeholder characters, because
``>!`` collides with block quotes and HTML escaping and ``[T](/s X)`` collides
with links. The source's own ``&``, ``<``, ``>`` and ``"`` are escaped next, so
every tag in the output is one the renderer wrote.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.spoilers import SPAN_PATTERN

# Placeholders, removed from the source first: span open and close, link open and
# close, code open, and the end of a topic, a link target or code. Text between
# an opening placeholder and _END is literal.
_OPEN, _END, _CLOSE, _LINK, _LINK_CLOSE, _CODE = "\u0001", "\u0002", "\u0003", "\u0004", "\u0005", "\u0006"
# What stands for inline marks inside literal text until the inline rules are done.
_SHIELDED = {"*": "\u000e", "_": "\u000f", "~": "\u0010", "`": "\u0011", "^": "\u0012", "[": "\u0013"}
_PLACEHOLDERS = "\u0001-\u0006"
_PRIVATE = "[\u0001-\u0006\u000e-\u0013]"

# The mark before a list item.
_ITEM = r"[ \t]*(?:[*+-]|\d{1,9}[.)])[ \t]"

TEXT_MODES = ("plain", "html")
CLASSIFY_MODES = ("document", "token")

# HTML elements that people type into comments; plain text drops their tags.
_TYPED_TAGS = "a b big blockquote br center code del div em font h1 h2 h3 hr i img li ol p pre s small span strike strong sub sup table td tr u ul".split()

_NAME = re.compile(r"^[A-Za-z][A-Za-z0-9]*$")


def _sub(col: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(col, F.lit(pattern), F.lit(replacement))


def escape_html(s: Column) -> Column:
    s = _sub(s, "&", "&amp;")
    s = _sub(s, "<", "&lt;")
    s = _sub(s, ">", "&gt;")
    return _sub(s, '"', "&quot;")


def _in_pieces(s: Column, cuts: str, work: Callable[[Column], Column]) -> Column:
    """``s`` cut where ``cuts`` matches, with ``work`` applied to every piece."""
    return F.array_join(F.transform(F.split(s, cuts, -1), work), "")


def _where(s: Column, marks: str, work: Callable[[Column], Column]) -> Column:
    """``work`` applied to ``s`` if ``marks`` matches in it, else ``s``: most comments hold few marks or none."""
    return F.get(F.transform(F.array(s), lambda t: F.when(t.rlike(marks), work(t)).otherwise(t)), F.lit(0))


def _shield_literals(s: Column) -> Column:
    """Hide inline marks in topics, link targets and code from the inline rules."""
    marks, shields = "".join(_SHIELDED), "".join(_SHIELDED.values())
    literal = f"^[{_OPEN}{_LINK}{_CODE}]"
    return _in_pieces(s, f"(?=[{_PLACEHOLDERS}])", lambda p: F.when(p.rlike(literal), F.translate(p, marks, shields)).otherwise(p))


def _mark_links(s: Column) -> Column:
    """Links to placeholders, except inside hidden texts, so that no hidden word is lost."""
    link = rf"\[([^\[\]\n]*)\]\(([^()\s{_PLACEHOLDERS}]+)\)"
    marked = f"{_LINK}$2{_END}$1{_LINK_CLOSE}"
    return _in_pieces(
        s, f"(?={_OPEN})|(?<={_CLOSE})", lambda p: F.when(p.startswith(_OPEN), p).otherwise(_sub(p, link, marked))
    )


def unescape_html(s: Column) -> Column:
    """Decode the renderer's entities."""
    s = _sub(s, "&lt;", "<")
    s = _sub(s, "&gt;", ">")
    s = _sub(s, "&quot;", '"')
    return _sub(s, "&amp;", "&")


def _mark_headings(s: Column) -> Column:
    for level in range(6, 0, -1):
        s = _sub(s, rf"(?m)^#{{{level}}}[ \t]+(.+?)[ \t#]*$", rf"<h{level}>$1</h{level}>")
    return s


def _mark_lists(s: Column) -> Column:
    s = _sub(s, rf"(?m)^{_ITEM}+(.+)$", "<li>$1</li>")
    s = _sub(s, r"(?m)(?<!</li>\n)^<li>", "<ul><li>")
    return _sub(s, r"(?m)</li>$(?!\n<li>)", "</li></ul>")


def _mark_inline(s: Column) -> Column:
    """Strong, emphasis, strike-through and superscript."""
    s = _sub(s, r"\*\*(?=\S)([^\n]+?)\*\*", "<strong>$1</strong>")
    s = _sub(s, r"(?<![A-Za-z0-9_])__(?=\S)([^\n]+?)__(?![A-Za-z0-9_])", "<strong>$1</strong>")
    s = _sub(s, r"\*(?=[^\s*])([^*\n]+?)\*", "<em>$1</em>")
    s = _sub(s, r"(?<![A-Za-z0-9_])_(?=[^\s_])([^_\n]+?)_(?![A-Za-z0-9_])", "<em>$1</em>")
    s = _sub(s, r"~~(?=\S)([^\n]+?)~~", "<del>$1</del>")
    s = _sub(s, r"\^\(([^()\n]*)\)", "<sup>$1</sup>")
    return _sub(s, r"\^([^\s^<]+)", "<sup>$1</sup>")


def _placeholders_to_elements(s: Column) -> Column:
    s = _sub(s, f"{_CODE}([^{_END}]*){_END}", "<code>$1</code>")
    s = _sub(s, f"{_LINK}([^{_END}]*){_END}", '<a href="$1">')
    s = _sub(s, _LINK_CLOSE, "</a>")
    s = _sub(s, f"{_OPEN}{_END}", '<span class="spoiler">')
    s = _sub(s, f"{_OPEN}([^{_END}]*){_END}", '<span class="spoiler" topic="$1">')
    for mark, shield in _SHIELDED.items():
        s = F.replace(s, F.lit(shield), F.lit(mark))
    return _sub(s, _CLOSE, "</span>")


def render_markup(text: Column) -> Column:
    """Render comment Markdown to HTML.

    Spoiler spans become ``<span class="spoiler">hidden</span>``, with a
    ``topic`` attribute when the span names one, and ``^word`` or ``^(words)``
    becomes ``<sup>``.
    """
    s = _sub(text, _PRIVATE, "")
    s = _sub(s, "\r\n?", "\n")
    s = _sub(s, SPAN_PATTERN, f"{_OPEN}$3{_END}$1$2$4$5{_CLOSE}")
    s = escape_html(s)
    # Block elements, one line at a time.
    s = _where(s, "#", _mark_headings)
    s = _sub(s, r"(?m)^&gt;[ \t]?(.*)$", "<blockquote>$1</blockquote>")
    s = _where(s, f"(?m)^{_ITEM}", _mark_lists)
    code = r"`([^`\n\u0001-\u0003]+)`"
    s = _where(s, f"[`{_PLACEHOLDERS}]", lambda t: _shield_literals(_sub(t, code, f"{_CODE}$1{_END}")))
    s = _where(s, rf"[\[{_PLACEHOLDERS}]", lambda t: _shield_literals(_mark_links(t)))
    s = _where(s, r"[*_~^]", _mark_inline)
    # Paragraphs: blank lines separate them; block elements are not wrapped.
    s = F.trim(s, F.lit(" \t\n"))
    s = _sub(s, r"\n[ \t]*\n[ \t\n]*", "</p>\n<p>")
    s = F.concat(F.lit("<p>"), s, F.lit("</p>"))
    s = _sub(s, r"<p>(<(?:h[1-6]|blockquote|ul)>)", "$1")
    s = _sub(s, r"(</(?:h[1-6]|blockquote|ul)>)</p>", "$1")
    s = _sub(s, r"<p></p>", "")
    return _where(s, _PRIVATE, _placeholders_to_elements)


def retag_spoilers(html: Column) -> Column:
    """Rename ``span`` elements of class ``spoiler`` to ``spoiler`` elements.

    The ``class`` attribute is dropped and any other attribute stays. A span
    without that class is left alone. Spoiler spans are not nested.
    """
    return _sub(
        html,
        r'(?s)<span\b([^>]*?)\s+class="spoiler"([^>]*)>(.*?)</span>',
        "<spoiler$1$2>$3</spoiler>",
    )


def _names_alternation(names: Iterable[str]) -> str:
    names = sorted({n.lower() for n in names})
    for n in names:
        if not _NAME.match(n):
            raise ValueError(f"tag names are letters and digits, got {n!r}")
    return "(?:" + "|".join(names) + ")(?![A-Za-z0-9])"


def strip_tags(
    html: Column,
    keep: Iterable[str] = (),
    drop: Iterable[str] = (),
    remove_others: bool = True,
) -> Column:
    """Remove tags but keep their content.

    A tag is ``<``, an optional ``/``, an ASCII letter, then everything up to
    the next ``>``; its name is the letters and digits after ``<`` or ``</``,
    compared case-insensitively. A tag is removed when its name is in ``drop``,
    or when ``remove_others`` holds and its name is not in ``keep``. All other
    text stays as it is, including comments ``<!--...-->`` and anything inside
    them, declarations, entities and a stray ``<``.
    """
    keep, drop = list(keep), list(drop)
    conditions = []
    if drop:
        conditions.append(_names_alternation(drop))
    if remove_others:
        conditions.append(f"(?!{_names_alternation(keep)})" if keep else "")
    if not conditions:
        return html
    name_start = "(?i:(?=" + "|".join(conditions) + ")[A-Za-z])"
    pattern = r"(<!--[\s\S]*?-->)|</?" + name_start + "[^>]*>"
    return _sub(html, pattern, "$1")


def convert_text(text: Column, text_mode: str = "plain", classify: str = "document") -> Column:
    """Convert comment Markdown in one of four modes.

    ================  ==========  =====================================
    text_mode         classify    result
    ================  ==========  =====================================
    plain             document    plain text, no tags, entities decoded
    plain             token       plain text with ``<spoiler>`` tags
    html              document    HTML without spoiler tags
    html              token       HTML with ``<spoiler>`` tags
    ================  ==========  =====================================

    The hidden words of every span stay in the text in all modes.
    """
    if text_mode not in TEXT_MODES:
        raise ValueError(f"text_mode must be one of {TEXT_MODES}, got {text_mode!r}")
    if classify not in CLASSIFY_MODES:
        raise ValueError(f"classify must be one of {CLASSIFY_MODES}, got {classify!r}")
    return convert_rendered(render_markup(text), text_mode, classify)


def _plain(s: Column) -> Column:
    """Decoded text without the tags that the source itself spelled out.

    Such a tag has a known name and nothing but attributes with values; ``a <b and b> c``
    holds none.
    """
    attribute = r"""\s+[A-Za-z-]++\s*+=\s*+(?:"[^"<>]*+"|'[^'<>]*+'|[^\s"'<>]++)"""
    typed = rf"(?i)</?{_names_alternation(_TYPED_TAGS)}(?:{attribute})*+\s*+/?>"
    return _where(s, "[&<]", lambda t: _sub(unescape_html(t), typed, ""))


def convert_rendered(html: Column, text_mode: str = "plain", classify: str = "document") -> Column:
    """:func:`convert_text` from already rendered HTML, so several modes can
    share one rendering."""
    if text_mode not in TEXT_MODES:
        raise ValueError(f"text_mode must be one of {TEXT_MODES}, got {text_mode!r}")
    if classify not in CLASSIFY_MODES:
        raise ValueError(f"classify must be one of {CLASSIFY_MODES}, got {classify!r}")
    if text_mode == "plain" and classify == "document":
        return _plain(strip_tags(html))
    tagged = retag_spoilers(html)
    if text_mode == "plain":
        return _plain(strip_tags(tagged, keep=["spoiler"]))
    if classify == "document":
        return strip_tags(tagged, drop=["spoiler"], remove_others=False)
    return tagged
