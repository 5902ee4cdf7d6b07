"""Extract a web page's visible text as one line per block, with prose and boilerplate flags derived from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from itertools import islice
from typing import NamedTuple

# HTML elements grouped by layout and visibility.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend "
    "main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Start tag -> (open elements it implicitly closes, containers that prevent this if opened more recently).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, roles and class or id keywords that mark an element as boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe topbar widget".split()
)
ARTICLE_NAMES = frozenset(
    "article articlebody articlecontent articletext entrycontent postbody postcontent story storybody".split()
)
# Class names containing these words, such as "has-sidebar", describe the surrounding page rather than the element.
STATE_WORDS = frozenset("category has layout no tag with without".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MENU_LINK_SHARE = 0.8
MENU_LINKS = 3

# Unterminated tokens match to the end of the input, so no alternative rescans the same text.
TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]++|<(?![a-z/!?]))
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<code>script|style|textarea)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=code)[^>]*+>?|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HINT_ATTRIBUTES = ("class", "id", "itemprop", "role", "hidden", "style")
HINT_ATTRIBUTE_PATTERN = re.compile("|".join(HINT_ATTRIBUTES), re.IGNORECASE)
SELF_CLOSING_SUFFIXES = ("/", '"/', "'/", " /")
# These numeric entities are far beyond the Unicode range and can exceed Python's digit limit for int parsing.
OVERSIZED_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,}")


class Line(NamedTuple):
    """A text block, which the markup may flag as article prose (a paragraph, heading or item) or as boilerplate."""

    text: str
    is_prose: bool
    is_furniture: bool


class _ElementContext(NamedTuple):
    """An element's enclosing block tag, visibility and page regions."""

    block: str = "body"
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    form: bool = False
    main: bool = False
    article: bool = False


_BOILERPLATE_CONTEXT = _ElementContext(furniture=True)


def extract_page_lines(html: str, use_markup: bool = True) -> list[Line]:
    """Return the page's visible blocks in order, with entities decoded and whitespace collapsed.

    With ``use_markup``, blocks are flagged as boilerplate if they are marked up as such, fall outside the declared
    article, or consist mostly of links. Otherwise, no block is flagged as prose or boilerplate.
    """
    blocks = _LineReader(use_markup, BOILERPLATE_WORDS).read(html)
    if all(ctx.furniture for _, ctx in blocks):
        # A wrapper like "content-sidebar-wrap" may have caused a titled article to be misclassified as boilerplate.
        fallback_blocks = _LineReader(use_markup, frozenset()).read(html)
        blocks = (
            fallback_blocks
            if any(ctx.article and ctx.block == "h1" for _, ctx in fallback_blocks)
            else blocks
        )
    content_contexts = {ctx for _, ctx in blocks} - {_BOILERPLATE_CONTEXT}
    for region in ("main", "article"):
        if region_contexts := {ctx for ctx in content_contexts if getattr(ctx, region)}:
            title_contexts = {ctx for ctx in content_contexts if ctx.block == "h1"}
            content_contexts = (
                region_contexts
                if region_contexts & title_contexts
                else region_contexts | title_contexts
            )
    return [
        Line(
            text,
            ctx in content_contexts and ctx.article and ctx.block in PROSE_TAGS,
            ctx not in content_contexts,
        )
        for text, ctx in blocks
    ]


def extract_menu_links(html: str) -> str:
    """Return the first `MENU_LINKS` hrefs, space-separated, as a fingerprint that distinguishes a site's templates."""
    links = (
        _parse_attributes(token["attributes"])
        for token in TOKEN_PATTERN.finditer(html)
        if token["tag"] in ("a", "A")
    )
    return " ".join(
        islice((link["href"] for link in links if "href" in link), MENU_LINKS)
    )


class _LineReader:
    """Lenient HTML parser that tracks open elements and, like a browser, tolerates missing or unmatched end tags."""

    def __init__(self, use_markup: bool, furniture_words: frozenset[str]) -> None:
        self._blocks = []
        self._use_markup = use_markup
        self._furniture_words = furniture_words
        self._open = [("", _ElementContext())]
        self._open_counts = defaultdict(int)
        self._parts = []
        self._furniture_parts = []
        self._link_chars = 0
        self._text_place = _ElementContext()

    def read(self, html: str) -> list[tuple[str, _ElementContext]]:
        for text, _, closing, tag, attributes in map(
            re.Match.groups, TOKEN_PATTERN.finditer(html)
        ):
            if text:
                self._add_text(
                    unescape(OVERSIZED_ENTITY_PATTERN.sub("&#65533", text))
                    if "&" in text
                    else text
                )
            elif tag:
                if not closing:
                    self._start_tag(tag.lower(), attributes)
                if closing or attributes[-2:] in SELF_CLOSING_SUFFIXES:
                    self._end_tag(tag.lower())
        self._end_line()
        return self._blocks

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in BLOCK_TAGS:
            self._close_element("p")
        if tag in IMPLIED_END_TAGS and any(
            map(self._open_counts.get, IMPLIED_END_TAGS[tag][0])
        ):
            tags_to_close, containers = IMPLIED_END_TAGS[tag]
            nearest = next(
                name
                for name, _ in reversed(self._open)
                if name in tags_to_close or name in containers
            )
            if nearest in tags_to_close:
                self._close_element(nearest)
        if tag not in VOID_TAGS:
            hint_attrs = ()
            if attributes and HINT_ATTRIBUTE_PATTERN.search(attributes):
                hint_attrs = tuple(
                    pair
                    for pair in _parse_attributes(attributes).items()
                    if pair[0] in HINT_ATTRIBUTES
                )
            ctx = _resolve_element_context(
                self._open[-1][1],
                tag,
                hint_attrs,
                self._use_markup,
                self._furniture_words,
            )
            self._open.append((tag, ctx))
            self._open_counts[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close_element(tag)

    def _add_text(self, text: str) -> None:
        ctx = self._open[-1][1]
        if ctx.unseen:
            return
        is_title = ctx.block in HEADING_TAGS and (ctx.article or ctx.main)
        if ctx.furniture or ctx.form or (ctx.header and not is_title):
            self._furniture_parts.append(text)
        else:
            self._parts.append(text)
            self._text_place = ctx
            if self._open_counts["a"] and self._use_markup:
                self._link_chars += _count_alphanumeric(text)

    def _close_element(self, tag: str) -> None:
        remaining = self._open_counts[tag] - 1
        while self._open_counts[tag] > remaining >= 0:
            self._open_counts[self._open.pop()[0]] -= 1

    def _end_line(self) -> None:
        """Flush buffered text. Inline boilerplate, such as a button in a paragraph, is emitted as a separate line."""
        if self._furniture_parts:
            if text := _collapse_whitespace(self._furniture_parts):
                self._blocks.append((text, _BOILERPLATE_CONTEXT))
            self._furniture_parts = []
        if self._parts:
            text = _collapse_whitespace(self._parts)
            ctx = self._text_place
            allows_links = ctx.block == "h1" or (
                ctx.article and ctx.block in PROSE_TAGS and ctx.block != "li"
            )
            is_menu = (
                self._link_chars
                and not allows_links
                and self._link_chars >= MENU_LINK_SHARE * _count_alphanumeric(text)
            )
            if text:
                self._blocks.append((text, _BOILERPLATE_CONTEXT if is_menu else ctx))
            self._parts, self._link_chars = [], 0


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(source)
    }


def _collapse_whitespace(parts: list[str]) -> str:
    text = "".join(parts)
    if "  " in text or not text.isprintable():
        text = b" ".join(text.encode().split()).decode()
    return text.strip()


@lru_cache(maxsize=4096)
def _resolve_element_context(
    parent: _ElementContext,
    tag: str,
    telling: tuple[tuple[str, str], ...],
    use_markup: bool,
    furniture_words: frozenset[str],
) -> _ElementContext:
    """Derive an element's context from its parent, tag and hint attributes. Cached because templates repeat elements."""
    ctx = parent._replace(block=tag) if tag in BLOCK_TAGS else parent
    attrs = dict(telling)
    if (
        tag in INVISIBLE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return ctx._replace(unseen=True)
    if not use_markup or tag in ("html", "body"):
        return ctx
    return _apply_markup_hints(ctx, tag, attrs, furniture_words)


def _apply_markup_hints(
    ctx: _ElementContext,
    tag: str,
    attrs: dict[str, str],
    furniture_words: frozenset[str],
) -> _ElementContext:
    """Apply tag, role and name hints. Content regions clear ``form`` because some sites wrap the whole page in a form."""
    role = attrs.get("role")
    names = set()
    words = set()
    for (
        name
    ) in f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('itemprop', '')}".split():
        parts = [part.lower() for part in NAME_WORD_PATTERN.findall(name)]
        if STATE_WORDS.isdisjoint(parts) and tag not in HEADING_TAGS:
            names.add("".join(parts))
            words.update(parts)
    if tag == "main" or role == "main":
        return ctx._replace(main=True, furniture=False, header=False, form=False)
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not furniture_words.isdisjoint(words)
    ):
        return ctx._replace(furniture=True)
    if tag == "article" or not ARTICLE_NAMES.isdisjoint(names):
        return ctx._replace(article=True, form=False)
    if tag == "header" or "header" in words:
        return ctx._replace(header=True)
    return ctx._replace(form=True) if tag == "form" else ctx


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))
