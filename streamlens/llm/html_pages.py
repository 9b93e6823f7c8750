"""Reading the block structure of HTML pages: elements, their place on the page, and their text."""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that end an open one of the same kind.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
ENDS_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
SPACED = {"br", "td", "th", "img"}  # parts of one block that white space separates

MAIN = {"article", "main"}
# Elements and names in class, id or role that mark page furniture.
FURNITURE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"} | RAW
# After these words, a name tells what the element has beside it or lacks, not what it is.
BESIDE = re.compile(r"(?:^|[-_])(?:has|with|without|no)[-_].*")
# Words that say how an element is built; what it holds stands before them (``share-buttons``, ``ad-slot-2``).
HOLDERS = {"area", "bar", "block", "box", "buttons", "column", "container", "content", "form", "group", "inner", "item",
           "items", "links", "list", "outer", "panel", "row", "section", "slot", "thread", "top", "wrap", "wrapper"}
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "promo", "sponsor", "sponsored"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
FURNITURE_NAMES = ADVERT_NAMES | COMMENT_NAMES | {
    "banner", "breadcrumb", "breadcrumbs", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer",
    "gdpr", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "related", "search", "share", "sharing", "sidebar", "social", "subscribe", "toolbar", "widget",
}


def names_of(attributes: str) -> list[str]:
    """The lower-case names in an element's class, id and role."""
    return [w for m in ATTRIBUTE.finditer(attributes) for w in (m[2] or m[3] or m[4] or "").lower().split()]


def subjects(names: list[str]) -> set[str]:
    """What each name is about: its last word that is no number and tells more than how the element is built."""
    found = set()
    for name in names:
        words = [w for w in re.split(r"[-_]+", BESIDE.sub("", name)) if w and not w.isdigit()]
        while len(words) > 1 and words[-1] in HOLDERS:
            words.pop()
        found.update(words[-1:])
    return found


class Element:
    """An open element: its tag, its path of tags and names, and whether it is page furniture or holds an article."""

    __slots__ = ("comments", "holds_article", "main", "named_furniture", "path", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        names = names_of(attributes)
        about = subjects(names)
        self.tag = tag
        # A digest, so that deep nesting doesn't make long paths.
        own = (parent.path + ">" if parent else "") + ".".join([tag, *sorted(set(names))])
        self.path = blake2b(own.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()
        self.named_furniture = tag not in ("html", "body") and bool(about & FURNITURE_NAMES)
        # Readers' comments may be articles themselves; they are never the page's own.
        self.comments = tag not in ("html", "body") and bool(about & COMMENT_NAMES)
        self.main = tag in MAIN or "main" in names
        self.holds_article = False  # until an article or main element opens in it, or is it

    @property
    def furniture(self) -> bool:
        """Whether the element is page furniture; a name alone doesn't make it so around an article."""
        return self.tag in FURNITURE_TAGS or (self.named_furniture and not self.holds_article)


def page_blocks(html: str | None) -> list[tuple[list[Element], str]]:
    """The text blocks of a page in order, each with its open block elements.

    Forgives what browsers forgive: missing end tags, unclosed inline markup,
    stray end tags and a page that breaks off.
    """
    blocks: list[tuple[list[Element], str]] = []
    advert, depth = "", 0  # an advert inside a line of text, and how many elements of its kind are open in it
    stack: list[Element] = []
    pieces: list[str] = []
    html, at = html or "", 0

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack.copy(), text))
        pieces.clear()

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in tags:
                flush()
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    while match := TAG.search(html, at):
        if match.start() > at and not advert:
            pieces.append(unescape(html[at:match.start()]))
        at, tag = match.end(), (match[2] or "").lower()
        if tag and tag == advert:
            depth += -1 if match[1] else 1
            advert = advert if depth else ""
        elif tag in INLINE and not match[1] and not advert and subjects(names_of(match[3])) & ADVERT_NAMES:
            advert, depth = tag, 1
        if not tag or tag in INLINE:
            continue
        if tag not in VOID and tag not in RAW:
            advert = ""  # an advert that was never closed ends with its line
        if tag in SPACED:
            pieces.append(" ")
        if match[1]:
            if tag not in VOID:
                close({tag}, set())
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in VOID:
            if tag == "hr":
                flush()
        else:
            if tag in ENDS_P:
                close({"p"}, {"td", "th", "button", "article", "body"})
            close(SELF_ENDING.get(tag, set()), {"ul", "ol", "dl", "table", "select", "article", "body"})
            if tag not in SPACED:
                flush()
            stack.append(Element(tag, match[3], stack[-1] if stack else None))
            if tag in MAIN:
                if any(element.comments for element in stack):
                    stack[-1].main = False
                else:
                    for element in stack:
                        element.holds_article = True
    if not advert:
        pieces.append(unescape(html[at:]))
    flush()
    return blocks
