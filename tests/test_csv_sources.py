"""CSV extracts and lookup files written by the test, read back by header name."""

import http.client
import io
import os
import sys
import tempfile
import urllib.error
import urllib.parse
import urllib.request

import pytest
from pyspark import cloudpickle
from requestlake.sources.seeds import read_lookup_seeds

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks use the endpoints defined here


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_lookup_seeds(spark):
    root = tempfile.mkdtemp(prefix="seeds-")
    # Invented lookup rows, one with an empty agency and one repeated.
    write(f"{root}/agency.csv", "Agency|Complaint Type|Descriptor|Public View|Location_Type\nNYPD|Noise|Party|Y|Street\nNYPD|Noise|Party|Y|Street\n|Noise|Party|N|Street\n")
    write(f"{root}/housing.csv", "Complaint Type|Descriptor|BMP\nHeat|Unit|Y\n|Unit|N\n")
    got = [tuple(r) for r in read_lookup_seeds(spark, f"{root}/agency.csv", f"{root}/housing.csv").collect()]
    assert sorted(got, key=repr) == sorted([
        ("agency", "NYPD", "Noise", "Party", "Y", "Street", None),
        ("agency", "NYPD", "Noise", "Party", "Y", "Street", None),
        ("agency", None, "Noise", "Party", "N", "Street", None),
        ("housing", None, "Heat", "Unit", None, None, "Y"),
        ("housing", None, None, "Unit", None, None, "N"),
    ], key=repr)


RECORDS = 11
LINES = [f'{i},"line one\nline {i}"\n' for i in range(RECORDS)]  # invented records with a line break each


def http_answer(body: bytes, head: str) -> http.client.HTTPResponse:
    """Python's own response object, reading from memory."""

    class Socket:
        def makefile(self, mode):
            return io.BytesIO(f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body)

    response = http.client.HTTPResponse(Socket())
    response.begin()
    return response


class Endpoint:
    """Answers requests from memory; the answers numbered in ``cuts`` end after so many bytes. Gives at most ``most`` records."""

    def __init__(self, cuts=(), declared=True, most=100):
        self.cuts, self.declared, self.most, self.asked = dict(cuts), declared, most, []

    def __call__(self, url, timeout):
        query = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        start, n = int(query["$offset"][0]), int(query["$limit"][0])
        self.asked.append((start, n))
        body = ("unique_key,status\n" + "".join(LINES[start : start + min(n, self.most)])).encode()
        head = f"Content-Length: {len(body)}" if self.declared else "Connection: close"
        return http_answer(body[: self.cuts.get(len(self.asked), len(body))], head)
