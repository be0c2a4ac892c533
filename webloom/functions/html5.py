"""Per-page HTML reading: the part of page parsing that runs inside a Python task.

Spark has no HTML parser, so each page is turned into a tree here, inside
``mapInArrow`` (see :mod:`webloom.operators.pages`). The tree follows the
HTML5 tree-construction rules that matter for the facts we pull out of a page:
implied end tags (``li``, ``p``, ``dd``, ``dt``), scopes, void elements,
raw-text and RCDATA elements, the list of active formatting elements with its
reconstruction step and the adoption agency algorithm (which can clone ``a``
and ``b`` elements), the form element pointer, and templates whose contents
are not part of the document. Tables get their implied rows and bodies, cells
end where the next one starts, and what may not stand in a table moves in front
of it. ``select`` and foreign content are treated as ordinary elements. A page cut off inside a tag or comment parses as
far as it goes, the way the HTML5 tokenizer drops an unfinished tag at end of
input.

:func:`read_page` returns plain tuples; everything else is Spark's job.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5 as _ENTITIES

_WS = "\t\n\f\r "
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Element categories from the HTML5 tree-construction rules.
VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split()
)
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button caption center col
    colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5
    h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav noembed
    noframes noscript object ol p param plaintext pre script search section select source style summary table
    tbody td template textarea tfoot th thead title tr track ul wbr xmp""".split()
)
SCOPE = frozenset("applet caption html table td th marquee object template".split())
LIST_SCOPE = SCOPE | {"ol", "ul"}
BUTTON_SCOPE = SCOPE | {"button"}
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that first close an open p element.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer
    header hgroup main menu nav ol p search section summary ul pre listing""".split()
)
# End tags that close their element if it is in scope.
BLOCK_END = CLOSES_P | {"button"}
RAW_TEXT = frozenset("script style xmp iframe noembed noframes".split())
RCDATA = frozenset("title textarea".split())
MARKER_TAGS = frozenset("applet marquee object template".split())
# Parts of a table: the open elements that can hold each, outermost last, and the
# element that is implied where the nearest holder is missing.
_BODIES = ("tbody", "thead", "tfoot")
TABLE_PARTS = {
    "td": ("tr", *_BODIES, "table"),
    "th": ("tr", *_BODIES, "table"),
    "tr": (*_BODIES, "table"),
    "col": ("colgroup", "table"),
    **dict.fromkeys(("caption", "colgroup", *_BODIES), ("table",)),
}
IMPLIED_PART = {"td": "tr", "th": "tr", "tr": "tbody", "col": "colgroup"}
CELLS = frozenset("td th caption".split())
TABLE_SCOPE = frozenset("html table template".split())
# Content put straight into one of these moves in front of the table instead.
NO_CONTENT = frozenset(("table", "tr", *_BODIES))
# Start tags inserted without reconstructing the active formatting elements.
NO_RECONSTRUCT = CLOSES_P | HEADINGS | frozenset(
    "form li dd dt plaintext table hr param source track textarea template script style title base link meta "
    "noframes iframe noembed frameset html head body".split()
)
# Input types that are buttons or hidden, not fields a visitor fills in.
NON_FIELD_INPUTS = frozenset("submit button hidden reset image".split())

_MARKER = None  # entry in the list of active formatting elements

_TAG_NAME = re.compile(r"[^\t\n\f\r />]*")
_ATTR_NAME = re.compile(r"[^\t\n\f\r />][^\t\n\f\r /=>]*")
_UNQUOTED = re.compile(r"[^\t\n\f\r >]*")
_SKIP = re.compile(r"[\t\n\f\r /]*")
_SPACE = re.compile(r"[\t\n\f\r ]*")
_COMMENT_END = re.compile(r"--!?>")
_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)")
_LEGACY = sorted((k for k in _ENTITIES if not k.endswith(";")), key=len, reverse=True)
_RAW_END = {t: re.compile(r"</(?i:%s)(?=[\t\n\f\r />])" % t) for t in RAW_TEXT | RCDATA}


def _attr_ref(m):
    ref = m.group(1)
    if ref[0] == "#" or ref in _ENTITIES:
        return unescape(m.group(0))
    # A legacy reference without ';' is decoded in an attribute only when the
    # next character is neither '=' nor an ASCII letter or digit.
    for name in _LEGACY:
        if ref.startswith(name):
            nxt = ref[len(name) : len(name) + 1]
            if nxt == "=" or (nxt.isascii() and nxt.isalnum()):
                return m.group(0)
            return _ENTITIES[name] + ref[len(name) :]
    return m.group(0)


def unescape_attribute(value: str) -> str:
    """Decode character references in an attribute value the way HTML5 does."""
    return _CHARREF.sub(_attr_ref, value) if "&" in value else value


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = None

    def append(self, node):
        if isinstance(node, Element):
            if node.parent is not None:
                node.parent.children.remove(node)
            node.parent = self
        self.children.append(node)


def _tokens(s):
    """Yield ('start', tag, attrs), ('end', tag), ('text', str) and ('raw', str) tokens.

    'raw' is the content of a raw-text or RCDATA element, which is inserted as
    text without reconstructing formatting elements.
    """
    n = len(s)
    pos = 0
    while pos < n:
        lt = s.find("<", pos)
        if lt < 0:
            yield ("text", unescape(s[pos:]).replace("\x00", ""))
            return
        if lt > pos:
            yield ("text", unescape(s[pos:lt]).replace("\x00", ""))
        c = s[lt + 1 : lt + 2]
        if c.isascii() and c.isalpha():
            m = _TAG_NAME.match(s, lt + 1)
            tag = m.group().translate(_ASCII_LOWER)
            attrs, pos = _attributes(s, m.end())
            if pos < 0:
                return  # end of input inside the tag: the tag is dropped
            if tag == "image":
                tag = "img"
            yield ("start", tag, attrs)
            if tag in RAW_TEXT or tag in RCDATA:
                m = _RAW_END[tag].search(s, pos)
                end = m.start() if m else n
                if tag == "textarea" and s.startswith("\n", pos):
                    pos += 1  # a newline right after the start tag is not content
                if end > pos:
                    body = s[pos:end].replace("\x00", "\ufffd")
                    yield ("raw", unescape(body) if tag in RCDATA else body)
                pos = end
            elif tag == "plaintext":
                if pos < n:
                    yield ("raw", s[pos:])
                return
        elif c == "/":
            c2 = s[lt + 2 : lt + 3]
            if c2.isascii() and c2.isalpha():
                m = _TAG_NAME.match(s, lt + 2)
                tag = m.group().translate(_ASCII_LOWER)
                _, pos = _attributes(s, m.end())
                if pos < 0:
                    return
                yield ("end", "img" if tag == "image" else tag)
            elif c2 == ">":
                pos = lt + 3
            elif c2 == "":
                yield ("text", "</")
                return
            else:
                gt = s.find(">", lt + 2)
                if gt < 0:
                    return
                pos = gt + 1
        elif c == "!":
            if s.startswith("<!--", lt):
                start = lt + 4
                if s.startswith(">", start):
                    pos = start + 1
                    continue
                if s.startswith("->", start):
                    pos = start + 2
                    continue
                m = _COMMENT_END.search(s, start)
                if not m:
                    return  # comment runs to the end of input
                pos = m.end()
            else:
                gt = s.find(">", lt + 2)
                if gt < 0:
                    return
                pos = gt + 1
        elif c == "?":
            gt = s.find(">", lt + 2)
            if gt < 0:
                return
            pos = gt + 1
        else:
            yield ("text", "<")
            pos = lt + 1


def _attributes(s, pos):
    """Read attributes up to the closing '>'; return (attrs, position after '>'), or (None, -1) at end of input."""
    attrs = {}
    n = len(s)
    while True:
        pos = _SKIP.match(s, pos).end()
        if pos >= n:
            return None, -1
        if s[pos] == ">":
            return attrs, pos + 1
        m = _ATTR_NAME.match(s, pos)
        name = m.group().translate(_ASCII_LOWER)
        pos = _SPACE.match(s, m.end()).end()
        value = ""
        if pos < n and s[pos] == "=":
            pos = _SPACE.match(s, pos + 1).end()
            if pos >= n:
                return None, -1
            q = s[pos]
            if q == '"' or q == "'":
                close = s.find(q, pos + 1)
                if close < 0:
                    return None, -1
                value = s[pos + 1 : close]
                pos = close + 1
            else:
                m = _UNQUOTED.match(s, pos)
                value = m.group()
                pos = m.end()
            value = unescape_attribute(value).replace("\x00", "\ufffd")
        if name not in attrs:
            attrs[name] = value


class _TreeBuilder:
    def __init__(self):
        self.root = Element("#document", {})
        self.stack = [self.root]
        self.active = []
        self.form = None
        self.skip_newline = False
        self.seen_table = False  # most pages have none, and need no search for one

    # -- helpers -------------------------------------------------------------
    @property
    def current(self):
        return self.stack[-1]

    def insert(self, tag, attrs, in_table=False):
        el = Element(tag, attrs)
        if in_table:
            self.current.append(el)
        else:
            self.place(el, self.current)
        self.stack.append(el)
        return el

    def place(self, node, target):
        """Append an element or text to ``target``, or put it in front of the table if ``target`` takes no content."""
        siblings, at = target.children, len(target.children)
        if target.tag in NO_CONTENT:
            table = next(el for el in reversed(self.stack) if el.tag == "table")
            target = table.parent
            siblings, at = target.children, target.children.index(table)
        if isinstance(node, Element):
            if node.parent is not None:
                old = node.parent.children
                before = old is siblings and old.index(node) < at
                old.remove(node)
                at -= before
            node.parent = target
            siblings.insert(at, node)
        elif at and isinstance(siblings[at - 1], str):
            siblings[at - 1] += node
        else:
            siblings.insert(at, node)

    def text(self, data):
        if self.current.tag in NO_CONTENT and not data.strip(_WS):
            self.current.children.append(data)
        else:
            self.place(data, self.current)

    # -- tables --------------------------------------------------------------
    def table_part(self):
        """The innermost open table or part of one, or None outside tables."""
        if not self.seen_table:
            return None
        for el in reversed(self.stack):
            if el.tag == "table" or el.tag in TABLE_PARTS:
                return el.tag
            if el.tag == "template":
                return None
        return None

    def close_part(self):
        part = self.table_part()
        self.pop_until((part,))
        if part in CELLS:
            self.clear_to_marker()

    def open_part(self, tag, attrs):
        """Start a part of a table: close the parts that cannot hold it and add those it implies."""
        holders = TABLE_PARTS[tag]
        while (part := self.table_part()) not in holders:
            self.close_part()
        while self.current.tag != part:
            self.stack.pop()
        implied = IMPLIED_PART.get(tag)
        if implied and part != implied and not (tag == "tr" and part in _BODIES):
            self.open_part(implied, {})
        self.insert(tag, attrs, in_table=True)
        if tag in CELLS:
            self.active.append(_MARKER)
        elif tag == "col":
            self.stack.pop()

    def end_part(self, tag):
        if self.in_scope(tag, TABLE_SCOPE):
            while self.table_part() != tag:
                self.close_part()
            self.close_part()

    def in_scope(self, tag, boundary=SCOPE):
        for el in reversed(self.stack):
            if el.tag == tag:
                return True
            if el.tag in boundary:
                return False
        return False

    def pop_until(self, tags):
        while len(self.stack) > 1:
            if self.stack.pop().tag in tags:
                return

    def implied_end(self, exclude=None):
        while self.current.tag in IMPLIED_END and self.current.tag != exclude:
            self.stack.pop()

    def close_p(self):
        if self.in_scope("p", BUTTON_SCOPE):
            self.implied_end("p")
            self.pop_until(("p",))

    def push_active(self, el):
        same = 0
        for i in range(len(self.active) - 1, -1, -1):
            e = self.active[i]
            if e is _MARKER:
                break
            if e.tag == el.tag and e.attrs == el.attrs:
                same += 1
                if same == 3:
                    del self.active[i]
                    break
        self.active.append(el)

    def clear_to_marker(self):
        while self.active:
            if self.active.pop() is _MARKER:
                return

    def reconstruct(self):
        act = self.active
        if not act or act[-1] is _MARKER or act[-1] in self.stack:
            return
        i = len(act) - 1
        while i > 0:
            e = act[i - 1]
            if e is _MARKER or e in self.stack:
                break
            i -= 1
        for j in range(i, len(act)):
            old = act[j]
            act[j] = self.insert(old.tag, dict(old.attrs))

    def last_active(self, tag):
        for i in range(len(self.active) - 1, -1, -1):
            e = self.active[i]
            if e is _MARKER:
                return None
            if e.tag == tag:
                return e
        return None

    # -- adoption agency -----------------------------------------------------
    def adoption(self, tag):
        if self.current.tag == tag and self.current not in self.active:
            self.stack.pop()
            return
        for _ in range(8):
            fe = self.last_active(tag)
            if fe is None:
                self.other_end(tag)
                return
            if fe not in self.stack:
                self.active.remove(fe)
                return
            if not self.in_scope_node(fe):
                return
            fi = self.stack.index(fe)
            furthest = None
            for el in self.stack[fi + 1 :]:
                if el.tag in SPECIAL:
                    furthest = el
                    break
            if furthest is None:
                del self.stack[fi:]
                self.active.remove(fe)
                return
            common = self.stack[fi - 1]
            bookmark = self.active.index(fe)
            node = last = furthest
            ni = self.stack.index(furthest)
            inner = 0
            while True:
                inner += 1
                ni -= 1
                node = self.stack[ni]
                if node is fe:
                    break
                if inner > 3 and node in self.active:
                    ai = self.active.index(node)
                    del self.active[ai]
                    if ai < bookmark:
                        bookmark -= 1
                if node not in self.active:
                    del self.stack[ni]
                    continue
                clone = Element(node.tag, dict(node.attrs))
                self.active[self.active.index(node)] = clone
                self.stack[ni] = clone
                node = clone
                if last is furthest:
                    bookmark = self.active.index(clone) + 1
                node.append(last)
                last = node
            self.place(last, common)
            clone = Element(fe.tag, dict(fe.attrs))
            for child in furthest.children:
                if isinstance(child, Element):
                    child.parent = clone
            clone.children = furthest.children
            furthest.children = []
            furthest.append(clone)
            ai = self.active.index(fe)
            del self.active[ai]
            if ai < bookmark:
                bookmark -= 1
            self.active.insert(bookmark, clone)
            self.stack.remove(fe)
            self.stack.insert(self.stack.index(furthest) + 1, clone)

    def in_scope_node(self, node):
        for el in reversed(self.stack):
            if el is node:
                return True
            if el.tag in SCOPE:
                return False
        return False

    def other_end(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            el = self.stack[i]
            if el.tag == tag:
                self.implied_end(tag)
                del self.stack[i:]
                return
            if el.tag in SPECIAL:
                return

    # -- tokens --------------------------------------------------------------
    def start(self, tag, attrs):
        if tag in ("html", "body", "head", "frameset"):
            if "id" in attrs:  # not nodes of this tree, but links can lead to their ids
                self.root.append(Element(tag, {"id": attrs["id"]}))
            return
        part = self.table_part()
        if tag in TABLE_PARTS:
            if part:
                self.open_part(tag, attrs)
            return
        if part == "colgroup" and tag != "template":
            self.close_part()
            part = "table"
        if part in NO_CONTENT:
            if tag == "table":
                self.end_part("table")
            elif tag == "form":  # holds nothing, but later fields of the table belong to it
                if self.form is None:
                    self.form = self.insert(tag, attrs, in_table=True)
                    self.stack.pop()
                return
            elif tag in ("script", "style", "template"):
                self.insert(tag, attrs, in_table=True)
                if tag == "template":
                    self.active.append(_MARKER)
                return
        if tag in CLOSES_P:
            self.close_p()
        elif tag in HEADINGS:
            self.close_p()
            if self.current.tag in HEADINGS:
                self.stack.pop()
        elif tag == "form":
            if self.form is not None and not any(e.tag == "template" for e in self.stack):
                return
            self.close_p()
        elif tag in ("li", "dd", "dt"):
            same = ("li",) if tag == "li" else ("dd", "dt")
            for el in reversed(self.stack):
                if el.tag in same:
                    self.implied_end(el.tag)
                    self.pop_until((el.tag,))
                    break
                if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                    break
            self.close_p()
        elif tag in ("plaintext", "hr", "xmp"):
            self.close_p()
        elif tag == "a":
            old = self.last_active("a")
            if old is not None:
                self.adoption("a")
                if old in self.active:
                    self.active.remove(old)
                if old in self.stack:
                    self.stack.remove(old)
        elif tag == "nobr":
            self.reconstruct()
            if self.in_scope("nobr"):
                self.adoption("nobr")
        elif tag == "button":
            if self.in_scope("button"):
                self.implied_end()
                self.pop_until(("button",))
        elif tag in ("option", "optgroup"):
            if self.current.tag == "option":
                self.stack.pop()
        if tag not in NO_RECONSTRUCT:
            self.reconstruct()
        el = self.insert(tag, attrs)
        self.seen_table |= tag == "table"
        if tag in VOID:
            self.stack.pop()
        elif tag in FORMATTING:
            self.push_active(el)
        elif tag in MARKER_TAGS:
            self.active.append(_MARKER)
        elif tag == "form" and not any(e.tag == "template" for e in self.stack[:-1]):
            self.form = el

    def end(self, tag):
        if tag in ("html", "body", "head"):
            return
        if tag == "table" or tag in TABLE_PARTS:
            self.end_part(tag)
        elif tag in FORMATTING:
            self.adoption(tag)
        elif tag == "p":
            if not self.in_scope("p", BUTTON_SCOPE):
                self.insert("p", {})
            self.implied_end("p")
            self.pop_until(("p",))
        elif tag == "li":
            if self.in_scope("li", LIST_SCOPE):
                self.implied_end("li")
                self.pop_until(("li",))
        elif tag in ("dd", "dt"):
            if self.in_scope(tag):
                self.implied_end(tag)
                self.pop_until((tag,))
        elif tag in HEADINGS:
            if any(self.in_scope(h) for h in HEADINGS):
                self.implied_end()
                self.pop_until(HEADINGS)
        elif tag == "form":
            node, self.form = self.form, None
            if node is not None and self.in_scope_node(node):
                self.implied_end()
                self.stack.remove(node)
        elif tag in BLOCK_END:
            if self.in_scope(tag):
                self.implied_end()
                self.pop_until((tag,))
        elif tag in MARKER_TAGS:
            if self.in_scope(tag):
                self.implied_end()
                self.pop_until((tag,))
                self.clear_to_marker()
        elif tag == "br":
            self.start("br", {})
        elif tag in VOID:
            return
        else:
            self.other_end(tag)

    def feed(self, html):
        for tok in _tokens(html):
            kind = tok[0]
            if kind == "text":
                data = tok[1]
                if self.skip_newline and data.startswith("\n"):
                    data = data[1:]
                self.skip_newline = False
                if data:
                    if self.current.tag not in NO_CONTENT or data.strip(_WS):
                        self.reconstruct()
                    self.text(data)
                continue
            elif kind == "raw":
                self.text(tok[1])
            self.skip_newline = False
            if kind == "start":
                self.start(tok[1], tok[2])
                self.skip_newline = tok[1] in ("pre", "listing")
            elif kind == "end":
                self.end(tok[1])
        return self.root


def parse(html: str) -> Element:
    """Build the document tree of one page."""
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    return _TreeBuilder().feed(html)


def _text(el, out):
    """All descendant text of ``el`` in document order (template contents left out)."""
    todo = list(reversed(el.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            out.append(node)
        elif node.tag != "template":
            todo.extend(reversed(node.children))
    return out


def _classes(el):
    return el.attrs.get("class", "").translate({ord(c): " " for c in _WS}).split(" ")


def _first_img_src(el):
    for child in el.children:
        if isinstance(child, Element) and child.tag == "img":
            return child.attrs.get("src")
    return None


def read_page(html):
    """Pull links, image slots, form fields and element ids out of one page.

    Returns ``(links, images, fields, ids)``:

    - links: ``(pos, depth, href, target, text, in_nav)`` per ``a`` element in
      document order; depth is ``max(0, li ancestors - 1)``; empty ``href`` or
      ``target`` becomes ``None``.
    - images: ``(pos, kind, src, position, full_href)`` per positioned image
      (class ``image`` with ``data-position``) or gallery anchor (an ``a`` whose
      parent has class ``gallery``).
    - fields: ``(pos, form_id, field, type, placeholder)`` per ``input`` or
      ``textarea`` inside a form, buttons and hidden inputs left out.
    - ids: the distinct ``id`` attribute values of the page.
    """
    links, images, fields, ids = [], [], [], set()
    if not html:
        return links, images, fields, []
    root = parse(html)
    # Iterative pre-order walk carrying (li ancestors, nav ancestors, nearest form).
    todo = [(root, 0, 0, None)]
    while todo:
        el, li, nav, form = todo.pop()
        tag = el.tag
        attrs = el.attrs
        if "id" in attrs:
            ids.add(attrs["id"])
        if tag == "a":
            href = attrs.get("href") or None
            target = attrs.get("target") or None
            links.append((len(links), max(0, li - 1), href, target, "".join(_text(el, [])), nav > 0))
            parent = el.parent
            is_gallery = parent is not None and "gallery" in _classes(parent)
        else:
            is_gallery = False
        if "data-position" in attrs and "image" in _classes(el):
            images.append((len(images), "image", _first_img_src(el), attrs["data-position"], None))
        if is_gallery:
            images.append((len(images), "gallery", _first_img_src(el), "center", attrs.get("href") or None))
        if form is not None and (tag == "textarea" or tag == "input"):
            kind = "textarea" if tag == "textarea" else attrs.get("type")
            if tag == "textarea" or (kind or "").translate(_ASCII_LOWER) not in NON_FIELD_INPUTS:
                fields.append((len(fields), form[0], attrs.get("name"), kind, attrs.get("placeholder")))
        if tag == "template":
            continue  # template contents are not part of the document
        child_li = li + (tag == "li")
        child_nav = nav + (tag == "nav")
        child_form = (attrs.get("id"),) if tag == "form" else form
        for child in reversed(el.children):
            if isinstance(child, Element):
                todo.append((child, child_li, child_nav, child_form))
    return links, images, fields, sorted(ids)
