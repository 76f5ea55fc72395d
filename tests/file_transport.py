"""A transport serving pages from files, for tests of the API reader.

The endpoint is a ``file://`` URL of a folder.  Responses live in
``<folder>/<since day>/<offset>.json`` with an optional ``.status`` next to it;
``<offset>.fail`` holds how many times to fail first.  All pages are made up for
the tests.
"""

from __future__ import annotations

import json
import os

def serve(url, params, headers, timeout):
    folder = url[len("file://"):]
    day = params["$where"].split("'")[1][:10]
    base = os.path.join(folder, day, str(params["$offset"]))
    fail = base + ".fail"
    if os.path.exists(fail):
        left = int(open(fail).read())
        if left > 0:
            with open(fail, "w") as f:
                f.write(str(left - 1))
            return 503, "<html>busy</html>"
    if not os.path.exists(base + ".json"):
        return 200, "[]"
    status = int(open(base + ".status").read()) if os.path.exists(base + ".status") else 200
    return status, open(base + ".json").read()


def write_pages(folder, day, pages, fails=None):
    os.makedirs(os.path.join(folder, day), exist_ok=True)
    for offset, body in pages.items():
        with open(os.path.join(folder, day, f"{offset}.json"), "w") as f:
            f.write(body if isinstance(body, str) else json.dumps(body))
    for offset, n in (fails or {}).items():
        with open(os.path.join(folder, day, f"{offset}.fail"), "w") as f:
            f.write(str(n))
