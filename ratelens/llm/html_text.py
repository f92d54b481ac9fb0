"""Main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and commas and passes them to its ancestors, less
with distance. A container's points are discounted by the share of its text that is links.
The best container is kept with the headings above it and the text beside it that is not mostly
links; navigation, page headers, footers, forms, adverts and comments are left out.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A quoted value ends at a quote that something may follow; otherwise the quote was never closed.
_AFTER_VALUE = r"(?=[\s/>]|[a-z-]+=|\Z)"
_QUOTED = rf"\"[^\"]*+\"{_AFTER_VALUE}|'[^']*+'{_AFTER_VALUE}"
# One piece of markup: a comment, an element whose content is no markup, a declaration or a tag.
# A tag with an unclosed quote ends at its first ">", and one without a ">" at the next tag.
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe)\b[^>]*+(?:>(?:.*?</(?P=raw)\s*>|.*\Z)|\Z)"
    r"|<[!?][^>]*+>?"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>\"']|{_QUOTED})*+(?:(?=>)|[^<>]*+))>?",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(
    rf"([^\s\"'<>/=]++)(?:\s*=\s*+({_QUOTED}|[^\s\"'<>]++))?", re.IGNORECASE | re.DOTALL
)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end when one of the same group starts, up to the element that holds them.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
P_HOLDERS = frozenset({"td", "th", "button", "caption", "object"})

BOILERPLATE_TAGS = frozenset(
    "head nav header footer aside button select dialog menu svg canvas audio video object"
    " applet fieldset".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert menu menubar".split()
)
# Words in class names and ids of page parts that are not the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner sidebar menu"
    " nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus"
    " respond replies cookie cookies consent gdpr notice notification alert popup modal overlay"
    " newsletter subscribe subscription signup login share sharing social related recommended"
    " widget toolbar pager pagination copyright skip".split()
)
# Words that say nothing about what a part holds.
PLACE_NAMES = frozenset(
    "area bar block bottom box col column container content count inner item items left link links list"
    " main outer page panel post posts right row section site slot text title top unit wrap wrapper".split()
)
HEADER_NAMES = frozenset({"header", "masthead"})
# A header named after one of these holds the title of an article, not that of the site.
ARTICLE_NAMES = frozenset("article chapter content entry post section story".split())
LAYOUT_WORDS = frozenset({"has", "with", "no", "without", "is"})  # "with-sidebar" is no sidebar
ARTICLES = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
PROSE = 80  # characters of a block that is no label or button
HOLDS_PAGE = ARTICLES | {"html", "body"}


def _names_boilerplate(label: str, of_article: bool, is_anchor: bool) -> bool:
    """Whether a class name or id stands for a part of the page that is not the article.

    The last word that says what a part is decides: ``cookie-notice`` is one, ``related-work`` is not.
    Ids of sections in an article are anchors made from titles, so all their words must agree.
    """
    words = [word for word in re.split(r"[-_]+|\d+", label) if word]
    if not words or words[0] in LAYOUT_WORDS:
        return False
    of_article = of_article or not ARTICLE_NAMES.isdisjoint(words)
    names = BOILERPLATE_NAMES - HEADER_NAMES if of_article else BOILERPLATE_NAMES
    telling = [word in names for word in words if word not in PLACE_NAMES]
    return bool(telling) and (all(telling) if is_anchor else telling[-1])


def _is_boilerplate(tag: str, attributes: str, inside_article: bool, by_name: bool) -> bool:
    if tag in BOILERPLATE_TAGS:
        return not (tag == "header" and inside_article)
    if tag in HOLDS_PAGE or not attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if name == "role" and value in BOILERPLATE_ROLES:
            return True
        if by_name and (name == "class" or (name == "id" and tag not in HEADINGS)):
            is_anchor = name == "id" and inside_article
            if any(_names_boilerplate(label, inside_article, is_anchor) for label in value.split()):
                return True
    return False


class Page:
    """The page's elements in order, and its blocks of text outside boilerplate."""

    def __init__(self, html: str, by_name: bool = True) -> None:
        self.tags, self.parents, self.dropped, self.in_article = ["html"], [0], [False], [False]
        self.holders, self.forms = [0], [0]  # nearest element that is not inline; nearest form, or 0
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._by_name = by_name
        self._stack, self._open = [0], {"html": 1}
        self._pieces: list[str] = []
        self._linked = 0
        self._element = 0
        place = 0
        for match in MARKUP.finditer(html):
            self._text(html[place : match.start()])
            place = match.end()
            if tag := match["tag"]:
                self._tag(tag.lower(), match["end"], match["attributes"])
        self._text(html[place:])
        self._end_block()
        self._drop_forms()

    def _drop_forms(self) -> None:
        """Drop the text of forms, but for a form that holds the page: one with most of its prose."""
        if any(self.forms[element] for element, _, _ in self.blocks):
            prose: dict[int, int] = {}
            for element, text, _ in self.blocks:
                form = self.forms[element]
                prose[form] = prose.get(form, 0) + (len(text) if len(text) >= PROSE else 0)
            kept = {form for form, chars in prose.items() if not form or 2 * chars > sum(prose.values())}
            self.blocks = [block for block in self.blocks if self.forms[block[0]] in kept]

    def _text(self, raw: str) -> None:
        top = self._stack[-1]
        if raw and not self.dropped[top]:
            text = unescape(raw) if "&" in raw else raw
            self._pieces.append(text)
            if self._open.get("a"):
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._element, text, self._linked))
            self._pieces, self._linked = [], 0

    def _pop(self, wanted: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of the wanted kinds, unless a limit comes first."""
        if not any(self._open.get(tag) for tag in wanted):
            return
        for depth in range(len(self._stack) - 1, 0, -1):
            tag = self.tags[self._stack[depth]]
            if tag in wanted:
                for element in self._stack[depth:]:
                    self._open[self.tags[element]] -= 1
                del self._stack[depth:]
                return
            if tag in limits:
                return

    def _tag(self, tag: str, end: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self._pieces.append(" ")
            elif end:
                self._pop({tag}, P_HOLDERS | {"p", "div", "li"})
            elif tag not in VOID and not attributes.endswith("/"):
                self._push(tag, attributes)
            return
        self._end_block()
        if end:
            self._pop({tag}, frozenset())
        else:
            self._pop({"p"}, P_HOLDERS)
            if tag in SIBLINGS:
                self._pop(*SIBLINGS[tag])
            if tag not in VOID and not attributes.endswith("/"):
                self._push(tag, attributes)
        self._element = self.holders[self._stack[-1]]

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._stack[-1]
        inside = self.in_article[parent]
        self.tags.append(tag)
        self.parents.append(parent)
        self.in_article.append(inside or tag in ARTICLES)
        self.dropped.append(
            self.dropped[parent] or _is_boilerplate(tag, attributes, inside, self._by_name)
        )
        element = len(self.tags) - 1
        self.holders.append(self.holders[parent] if tag in INLINE else element)
        self.forms.append(element if tag == "form" else self.forms[parent])
        self._stack.append(element)
        self._open[tag] = self._open.get(tag, 0) + 1

    def main_text(self) -> str:
        """The blocks of the best container and of what belongs to it, one per line."""
        if not self.blocks:
            return ""
        count = len(self.tags)
        points, chars, linked = [0.0] * count, [0] * count, [0] * count
        for element, text, links in self.blocks:
            chars[element] += len(text)
            linked[element] += links
            earned = 1 + text.count(",") + min(len(text) / 100, 3)
            weight, holder = 1.0, self.parents[element]
            for _ in range(4):
                points[holder] += earned * weight
                weight /= 2
                if not holder:
                    break
                holder = self.parents[holder]
        for element in range(count - 1, 0, -1):  # children come after their parents
            chars[self.parents[element]] += chars[element]
            linked[self.parents[element]] += linked[element]
        score = [p * (1 - min(1, a / c)) if c else 0 for p, a, c in zip(points, linked, chars, strict=True)]
        best = max(range(count), key=score.__getitem__)
        # Sections of one article belong together.
        holder = best
        while holder:
            if self.tags[holder] in ARTICLES:
                best = holder
                break
            holder = self.parents[holder]
        else:
            while best and chars[self.parents[best]] == chars[best]:  # a mere wrapper
                best = self.parents[best]
        holder = self.parents[best]
        # Text beside an <article> is not part of it, unless <main> holds both.
        alone = self.tags[best] in ARTICLES and not self.in_article[holder]
        around, element = {0}, best
        while element:
            element = self.parents[element]
            around.add(element)
        chosen = [best == 0] * count
        for element in range(1, count):
            parent = self.parents[element]
            chosen[element] = (
                element == best
                or chosen[parent]
                or (parent in around and self.tags[element] in HEADINGS)
                or (parent == holder and not alone and 2 * linked[element] <= chars[element])
                or (parent == holder and score[element] >= max(10, score[best] / 5))
            )
        return "\n".join(
            text
            for element, text, links in self.blocks
            if chosen[element] or (element == holder and not alone and 2 * links <= len(text))
        )


def main_text(html: str | None) -> str:
    """The main text of one page; empty for a null or empty page.

    If class names and ids rule out all text, they are ignored.
    """
    if not html:
        return ""
    return Page(html).main_text() or Page(html, by_name=False).main_text()


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the page's main text, and ``n_chars``.

    Each block of the article is one line, with character references decoded and white space
    turned into single spaces. Pages that are null, empty or without an article's text get an
    empty text. Input columns named ``text`` or ``n_chars`` are replaced.
    """
    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text", "n_chars")]
    return pages.select(*others, _main_texts("html").alias("text")).select(
        "*", F.char_length("text").cast("long").alias("n_chars")
    )
