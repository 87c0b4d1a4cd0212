"""Links and texts of HTML as Python's own HTML parser finds them, to check the regex expressions against."""

from __future__ import annotations

import re
from html.parser import HTMLParser

INTERNAL = ("https://tchap.gouv.fr/", "https://matrix.to")


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.skip = 0
        self.anchors = []
        self.cur = None

    def handle_starttag(self, tag, attrs):
        if tag == "mx-reply":
            self.skip += 1
            return
        if self.skip:
            return
        if tag == "a":
            d = dict(attrs)
            self.cur = {"href": d.get("href"), "pieces": []}
            self.anchors.append(self.cur)

    def handle_endtag(self, tag):
        if tag == "mx-reply" and self.skip:
            self.skip -= 1
        elif tag == "a":
            self.cur = None

    def handle_data(self, data):
        if not self.skip and self.cur is not None:
            self.cur["pieces"].append(data)


def html_link(fb: str):
    p = _Anchors()
    p.feed(fb or "")
    p.close()
    for a in p.anchors:
        h = a["href"]
        if h is None or h.startswith(INTERNAL):
            continue
        if h.startswith(("http://", "https://")):
            return h, "".join(s.strip() for s in a["pieces"] if s.strip())
    return None, None


class _Page(HTMLParser):
    HIDDEN = ("script", "style", "noscript")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hidden = 0
        self.pieces = []
        self.title = None
        self.in_title = False
        self.metas = []

    def handle_starttag(self, tag, attrs):
        if tag in self.HIDDEN:
            self.hidden += 1
            return
        if self.hidden:
            return
        if tag == "title" and self.title is None:
            self.in_title = True
            self.title = []
        if tag == "meta":
            self.metas.append(dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.HIDDEN:
            self.hidden -= 1

    def handle_endtag(self, tag):
        if tag in self.HIDDEN and self.hidden:
            self.hidden -= 1
        elif tag == "title":
            self.in_title = False

    def handle_data(self, data):
        if self.hidden:
            return
        self.pieces.append(data)
        if self.in_title:
            self.title.append(data)


def page_text(html: str, max_chars: int = 8000) -> str:
    p = _Page()
    p.feed(html or "")
    p.close()
    parts = []
    if p.title:
        t = "".join(s.strip() for s in p.title if s.strip())
        if t:
            parts.append(t)
    meta = next((m for m in p.metas if m.get("name") == "description"), None) or next(
        (m for m in p.metas if m.get("property") == "og:description"), None
    )
    if meta and meta.get("content"):
        parts.append(meta["content"].strip())
    body = " ".join(s.strip() for s in p.pieces if s.strip())
    parts.append(re.sub(r"\s+", " ", body))
    return "\n".join(x for x in parts if x)[:max_chars]
