"""A fake HTTP host that runs inside the fetch task, without a server or network access."""

from __future__ import annotations

import io
import sys
import time
from collections.abc import Mapping, Sequence
from email.message import Message
from pathlib import Path
from urllib.error import URLError
from urllib.request import BaseHandler, Request
from urllib.response import addinfourl

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeHost(BaseHandler):
    """Serve each URL's responses in order, repeating the last, and log every request to a file.

    A response is a bytes body, an HTTP error code, a redirect URL, or a simulated failure:
    ``silence`` (timeout), ``trickle`` (slow, endless body) or ``cut`` (truncated body).
    Use a ``(response, headers)`` tuple to set response headers.
    """

    handler_order = 1

    def __init__(self, log_path: Path, replies: Mapping[str, Sequence[object]]) -> None:
        self._log = log_path
        self._replies = replies
        log_path.touch()

    def requests(self) -> list[tuple[float, str, str]]:
        """Return the timestamp, URL and user agent of each logged request, oldest first."""
        entries = (line.split("\t") for line in self._log.read_text().splitlines())
        return sorted(
            (float(timestamp), url, user_agent)
            for timestamp, url, user_agent in entries
        )

    def http_open(self, request: Request) -> addinfourl:
        url = request.full_url
        prior_attempts = sum(logged_url == url for _, logged_url, _ in self.requests())
        with self._log.open("a") as log_file:
            log_file.write(
                f"{time.time()}\t{url}\t{request.get_header('User-agent')}\n"
            )
        if url not in self._replies:
            raise URLError("unreachable")
        reply = self._replies[url][min(prior_attempts, len(self._replies[url]) - 1)]
        body = io.BytesIO()
        headers = Message()
        status_code = 200
        if isinstance(reply, tuple):
            reply, extra_headers = reply
            for name, value in extra_headers.items():
                headers[name] = value
        match reply:
            case bytes():
                body = io.BytesIO(reply)
            case int():
                status_code = reply
            case "silence":
                raise URLError(TimeoutError("timed out"))
            case "trickle":
                body = _EndlessBody()
            case "cut":
                body, headers["Content-Length"] = io.BytesIO(b"half"), "8"
            case _:
                status_code, headers["Location"] = 302, reply
        response = addinfourl(body, headers, url, status_code)
        response.msg = "made up"
        return response


class _EndlessBody(io.BytesIO):
    """A slow response body that returns one byte at a time and never reaches EOF."""

    def read1(self, size: int = -1) -> bytes:
        time.sleep(0.02)
        return b"."
