"""Main text of web pages by two passes of block rules.

The first pass labels each block by where it stands, its length, its share of
stop words and its share of link text. The second gives short, undecided
blocks the label of their nearest decided neighbour. Stop words decide only on
pages that are mostly in a language they are listed for.
"""

from __future__ import annotations

import dataclasses
import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that end one block of text and begin another.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is no text of the page.
_HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav search select".split())
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted recommended "
    "related replies share sharing sidebar signup social sponsor sponsored subscribe subscription widget".split()
)
# Frequent function words of English, German, French, Spanish, Italian,
# Portuguese and Dutch.
_STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their they this to was we were which with you "
    "aber als auch auf aus bei das dem den der des die durch ein eine einen einer er es für hat ich im ist mit nach nicht noch oder sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous ont ou par pas plus pour qui que sa se ses son sont sur un une vous "
    "al como con del el ella ellos entre era esta este fue ha la las lo los más muy no nos o para pero por porque sin sobre su sus también una y ya "
    "che di gli non per sono uno è com do da em mais não os uma het een van dat niet zijn".split()
)
# Words that say what kind of box an element is: "sidebar-left" is a sidebar, but
# "login-guide" is a guide.
_BOX_WORDS = frozenset(
    "area bar block body bottom box btn button buttons card cell center col column container content desktop element elem form frame group holder icons inner item items left "
    "link links list main mobile module outer overlay panel placeholder region right row section slot small tools top unit units wrap wrapper zone".split()
)
# In a class such as "has-sidebar" these tell of the layout, not of the element.
_LAYOUT = re.compile(r"\b(?:has|have|with|without|no)[-_][\w-]+")
# Characters that say about as much as three letters.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
_SHORT, _STOP_SHARE, _LINK_SHARE = 70, 0.2, 0.4

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*)|[^>=]++)*+)>?|<[!?][^>]*>?""", re.S)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# End tags may be left out: an element ends where one that its list names begins
# (any block for a paragraph), unless that lies in an element of the second.
_ENDED_BY = {
    "li": ("li", "ol ul menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
    "tbody": ("thead tbody", "table"),
    "tfoot": ("thead tbody", "table"),
}
_ENDED_BY = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in _ENDED_BY.items()}
_PARAGRAPH = (frozenset(["p"]), frozenset("button caption table td th".split()))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclasses.dataclass
class Block:
    text: str
    link_chars: int
    heading: bool
    boilerplate: bool
    article: bool
    # The elements around it that a word marks as boilerplate.
    marks: tuple[int, ...] = ()

    @property
    def size(self) -> int:
        return len(self.text) + 2 * len(_DENSE.findall(self.text))

    @property
    def linked(self) -> float:
        return min(1.0, self.link_chars / len(self.text))


def _is_boilerplate(tag: str, inside_article: bool) -> bool:
    return tag in _BOILERPLATE_TAGS or tag == "header" and not inside_article


def _is_marked(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in ("html", "body", "main") or tag == "article" and not inside_article:
        return False
    return any(_names_boilerplate(name) for m in _NAMED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())


def _names_boilerplate(name: str) -> bool:
    """Whether a class names a boilerplate element: its last word decides that
    tells more than the kind of box."""
    words = re.findall("[a-z]+", _LAYOUT.sub(" ", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()))
    while len(words) > 1 and words[-1] in _BOX_WORDS:
        words.pop()
    return bool(words) and words[-1] in _BOILERPLATE_WORDS


def _unmark(found: list[Block], holders: set[int], cleared: set[int]) -> None:
    """Judge marked blocks: a mark doesn't count on an element that holds more
    text than all that is unmarked, if that is an article (``holders``) or
    several long blocks and so no mere notice."""
    while True:
        outside, groups = 0.0, {}
        for block in found:
            if block.boilerplate:
                continue
            own = block.size * (1 - block.linked)
            if marks := tuple(m for m in block.marks if m not in cleared):
                size, long = groups.get(marks, (0.0, 0))
                groups[marks] = size + own, long + (own >= _SHORT)
            else:
                outside += own
        larger = [(len(marks), -size, marks) for marks, (size, long) in groups.items() if size > outside and (long > 1 or marks[-1] in holders)]
        if not larger:
            break
        cleared.update(min(larger)[2])
    for block in found:
        block.boilerplate |= not cleared.issuperset(block.marks)


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order; broken markup is fine."""
    out: list[Block] = []
    parts: list[str] = []
    # Open elements: tag, whether boilerplate, whether inside an article, marks.
    stack: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
    # How many elements of each tag are open.
    open_tags: Counter[str] = Counter()
    # Open boilerplate within a line of text: place in the stack, and how much
    # text and link text the block had before it.
    inline: list[tuple[int, int, int]] = []
    # Marked elements that hold an article, and those whose mark doesn't count.
    holders: set[int] = set()
    cleared: set[int] = set()
    n_marks = 0
    links = link_chars = at = 0
    heading = False

    def end() -> None:
        nonlocal link_chars
        depth = len(stack)
        if inline:
            depth = inline[0][0]
            cut(inline[0])
        if text := " ".join("".join(parts).split()):
            out.append(Block(text, link_chars, heading, *stack[depth - 1][1:]))
        parts.clear()
        inline.clear()
        link_chars = 0

    def cut(since: tuple[int, int, int]) -> None:
        nonlocal link_chars
        del parts[since[1] :]
        link_chars = since[2]

    def leave(i: int) -> None:
        """Close the element at place ``i`` of the stack and all in it."""
        while inline and inline[-1][0] >= i:
            cut(inline.pop())
        open_tags.subtract(element[0] for element in stack[i:])
        del stack[i:]

    def imply_ends(tag: str) -> None:
        for ended, limits in (_PARAGRAPH, _ENDED_BY.get(tag, _PARAGRAPH)):
            for i in range(len(stack) - 1, 0, -1) if any(open_tags[t] for t in ended) else ():
                if stack[i][0] in ended:
                    leave(i)
                    break
                if stack[i][0] in limits:
                    break

    while at < len(page):
        found = _TOKEN.search(page, at)
        text = html.unescape(page[at : found.start() if found else len(page)])
        parts.append(text)
        link_chars += len(text) * (links > 0)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        if tag in _HIDDEN and not closing:
            if not found[3].endswith("/") or tag != "svg":
                close = re.compile(rf"</{tag}\b[^>]*>" if tag != "head" else r"</head\b[^>]*>|(?=<body\b)", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if tag in _BLOCKS:
            end()
            heading = tag in _HEADINGS and not closing
            links = 0
            if not closing:
                imply_ends(tag)
        if tag in _VOID:
            continue
        if closing:
            for i in range(len(stack) - 1, 0, -1) if open_tags[tag] else ():
                if stack[i][0] == tag:
                    leave(i)
                    break
        elif tag in _BLOCKS or tag in _BOILERPLATE_TAGS or found[3] and _is_marked(tag, found[3], stack[-1][2]):
            if tag not in _BLOCKS:
                inline.append((len(stack), len(parts), link_chars))
            _, bad, article, marks = stack[-1]
            if tag == "main":
                cleared.update(marks)
            elif tag == "article" and not article:
                holders.update(marks)
            if _is_marked(tag, found[3], article):
                n_marks += 1
                marks = (*marks, n_marks)
            open_tags[tag] += 1
            stack.append((tag, bad or _is_boilerplate(tag, article), article or tag in ("article", "main"), marks))
    end()
    _unmark(out, holders, cleared)
    return out


def _is_prose(block: Block) -> bool:
    """Whether it has the stop words of a listed language."""
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    return sum(w in _STOP_WORDS for w in words) >= _STOP_SHARE * max(1, len(words))


def _first_labels(found: list[Block]) -> list[bool | None]:
    labels: list[bool | None] = []
    undecided = []
    for i, block in enumerate(found):
        if block.boilerplate or block.linked > _LINK_SHARE and not block.article:
            labels.append(False)
        elif block.size < _SHORT or block.heading:
            labels.append(None)
        else:
            labels.append(True)
            if not block.article:
                undecided.append((i, block.size, _is_prose(block)))
    if 2 * sum(size for _, size, prose in undecided if prose) >= sum(size for _, size, _ in undecided):
        for i, _, prose in undecided:
            labels[i] = prose
    return labels


def main_text(page: str) -> str:
    """Text of the main content, blocks parted by an empty line."""
    found = blocks(page)
    labels = _first_labels(found)
    if True not in labels:
        # A page of short blocks only: what nothing speaks against is its text.
        labels = [label is None for label in labels]
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = last if label is None else (i, label)
        before.append(last)
    kept: list[str] = []
    following = None
    for i in range(len(found) - 1, -1, -1):
        label = labels[i]
        if label is not None:
            following = (i, label)
        elif found[i].article:
            label = True
        else:
            # A heading belongs to what follows it, all else to what is nearer.
            near = [x for x in (following, before[i]) if x]
            label = bool(near) and (near[0] if found[i].heading else min(near, key=lambda x: abs(x[0] - i)))[1]
        if label:
            kept.append(found[i].text)
    return "\n\n".join(reversed(kept))


def extract(page: Column) -> Column:
    """Main text of a column of pages. Null and empty pages give an empty
    text, as do pages without main content."""

    @F.arrow_udf(returnType="string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "") for p in column.to_pylist()], pa.string())

    return text(page)
