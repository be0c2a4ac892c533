"""Reference resolution of RFC 3986 (section 5.2), used to turn a link's href into the url it opens.

Per-row helper for :mod:`webloom.plans.corpus`; it runs inside a pandas UDF.
"""

from __future__ import annotations

import re

# The generic URI pattern of RFC 3986, appendix B.
_URI = re.compile(r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?", re.S)


def split(uri: str):
    """``(scheme, authority, path, query)``; absent parts are ``None`` (the fragment is dropped)."""
    m = _URI.match(uri)
    return m.group(2), (m.group(4) if m.group(3) else None), m.group(5), (m.group(7) if m.group(6) else None)


def remove_dot_segments(path: str) -> str:
    """Remove ``.`` and ``..`` segments (RFC 3986, section 5.2.4)."""
    out: list[str] = []
    while path:
        if path.startswith("../"):
            path = path[3:]
        elif path.startswith("./"):
            path = path[2:]
        elif path.startswith("/./"):
            path = path[2:]
        elif path == "/.":
            path = "/"
        elif path.startswith("/../"):
            path = path[3:]
            if out:
                out.pop()
        elif path == "/..":
            path = "/"
            if out:
                out.pop()
        elif path in (".", ".."):
            path = ""
        else:
            cut = path.find("/", 1)
            segment = path if cut < 0 else path[:cut]
            out.append(segment)
            path = "" if cut < 0 else path[cut:]
    return "".join(out)


def resolve(base: str, ref: str) -> str:
    """The target of reference ``ref`` seen from ``base``, without its fragment."""
    b_scheme, b_auth, b_path, b_query = split(base)
    scheme, auth, path, query = split(ref)
    if scheme is not None:
        path = remove_dot_segments(path)
    else:
        if auth is not None:
            path = remove_dot_segments(path)
        else:
            if path == "":
                path = b_path
                if query is None:
                    query = b_query
            elif path.startswith("/"):
                path = remove_dot_segments(path)
            else:
                if b_auth is not None and b_path == "":
                    merged = "/" + path
                else:
                    merged = b_path[: b_path.rfind("/") + 1] + path
                path = remove_dot_segments(merged)
            auth = b_auth
        scheme = b_scheme
    out = ""
    if scheme is not None:
        out += scheme + ":"
    if auth is not None:
        out += "//" + auth
    out += path
    if query is not None:
        out += "?" + query
    return out
