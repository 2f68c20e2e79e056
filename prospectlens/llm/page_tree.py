"""The visible text of web pages as a tree of blocks, made with the leniency that real markup needs."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

#: Elements that start and end blocks of text; all others lie within a line.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table caption tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never read as text of the page.
UNREAD = frozenset("script style title textarea noscript template iframe object svg math canvas audio video select xmp noembed noframes".split())
#: An element that starts also ends these, if one of them is the innermost open block.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
EMPTY = frozenset({"hr"})
#: Blocks nested deeper than this count as part of the block around them.
DEEPEST = 256

#: Comments, declarations and tags; each ends with the text if nothing else ends it.
MARKUP = re.compile(r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*>?|</?([a-zA-Z][^\s/>]*)((?:[^>"'=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?|["'])*+)>?""", re.S)


class PageTree:
    """Nodes in page order: block elements with their tag and attributes, and the runs of text directly inside them.

    ``parent`` and ``depth`` place each node, the first of which is the page itself.  ``tag`` is empty for a run of text,
    whose ``text`` has its white space made single, and ``linked`` tells how many of its characters are links.
    """

    def __init__(self, html: str):
        self.parent, self.depth, self.tag, self.attributes, self.text, self.linked = [-1], [0], ["page"], [""], [""], [0]
        self._open: list[tuple[str, int]] = [("page", 0)]
        self._names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_characters = False, 0
        at = 0
        while match := MARKUP.search(html, at):
            if match.start() > at:
                self._read(html[at:match.start()])
            at = match.end()
            if match[1]:
                name = match[1].lower()
                if match[0][1] == "/":
                    self._end(name)
                elif name in UNREAD:
                    end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self._start(name, match[2])
        self._read(html[at:])
        self._end_run()

    def _read(self, piece: str) -> None:
        piece = unescape(piece) if "&" in piece else piece
        self._pieces.append(piece)
        if self._in_link:
            self._link_characters += len(piece)

    def _add(self, tag: str, attributes: str, text: str, linked: int) -> None:
        around = self._open[-1][1]
        self.parent.append(around)
        self.depth.append(self.depth[around] + 1)
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.text.append(text)
        self.linked.append(linked)

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add("", "", text, min(self._link_characters, len(text)))
            self._pieces, self._link_characters = [], 0

    def _close(self) -> None:
        self._names[self._open.pop()[0]] -= 1

    def _start(self, name: str, attributes: str) -> None:
        if name not in BLOCKS:
            if name == "a":
                self._in_link = True
            elif name == "br":
                self._pieces.append(" ")
            return
        self._end_run()
        if self._open[-1][0] == "p":
            self._close()
        while self._open[-1][0] in ENDS.get(name, ()):
            self._close()
        if len(self._open) < DEEPEST:
            self._add(name, attributes, "", 0)
            node = len(self.parent) - 1
        else:
            node = self._open[-1][1]
        if name not in EMPTY:
            self._open.append((name, node))
            self._names[name] += 1

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        elif name in BLOCKS:
            self._end_run()
            if self._names[name]:
                while self._open[-1][0] != name:
                    self._close()
                self._close()
