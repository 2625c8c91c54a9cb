"""URL rules looked up in a memory-mapped array of sorted digests.

A rule is a host and the start of a path. The rules' 64-bit digests lie
sorted in one file that Spark hands to every executor and tasks map into
memory, so a list of any length costs a worker no heap. All rules that could
fit a URL are probed by binary search for a whole batch at once; the rule's
full text, stored behind the digests, confirms each hit.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ALLOW, BLOCK = "allow", "block"


def url_host(url: str = "url") -> Column:
    """What is between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def write_rules(rules: Iterable[tuple[str, str, str]], path: str) -> None:
    """Write (host, path, verdict) rules: their number, digests, text ends, path lengths, verdicts and texts."""
    found = sorted((xxh64_intdigest(text := (host + start).encode()), text, len(start.encode()), verdict == BLOCK) for host, start, verdict in rules)
    columns = [np.array([len(found)], np.uint64), np.array([x[0] for x in found], np.uint64)]
    columns += [np.cumsum([len(x[1]) for x in found]).astype(np.uint64), np.array([x[2] for x in found], np.uint64)]
    with open(path, "wb") as file:
        for column in columns:
            file.write(column.tobytes())
        file.write(bytes(x[3] for x in found) + b"".join(x[1] for x in found))


class Rules:
    """The mapped file of :func:`write_rules`."""

    def __init__(self, path: str) -> None:
        raw = np.memmap(path, np.uint8, "r")
        n = int(raw[:8].view(np.uint64)[0])
        self.digests, self.ends, self.lengths = raw[8 : 8 + 24 * n].view(np.uint64).reshape(3, n)
        self.blocks, self.texts = raw[8 + 24 * n : 8 + 25 * n], raw[8 + 25 * n :]
        self.path_lengths = np.unique(self.lengths).tolist()
        self.longest_host = int((np.diff(self.ends, prepend=np.uint64(0)) - self.lengths).max(initial=0))

    def find(self, texts: list[bytes], path_lengths: list[int]) -> np.ndarray:
        """The place of each rule text, with so many bytes of path; -1 if there is no such rule."""
        digests = np.fromiter(map(xxh64_intdigest, texts), np.uint64, len(texts))
        found = np.full(len(texts), -1)
        first = np.searchsorted(self.digests, digests)
        for i in np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digests) if len(self.digests) else ():
            at = int(first[i])
            while at < len(self.digests) and self.digests[at] == digests[i]:
                if self.lengths[at] == path_lengths[i] and self.text(at) == texts[i]:
                    found[i] = at
                at += 1
        return found

    def text(self, at: int) -> bytes:
        return self.texts[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()


@cache
def _opened(name: str) -> Rules:
    """The rules in a file that Spark has handed out, mapped once for each worker."""
    return Rules(SparkFiles.get(name))


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row's ``url``.

    ``rules`` are (host, start of the path, verdict). A rule fits its host and
    all subdomains; the longest that fits decides, and of equally long ones
    that with the longer host. URLs without a rule are allowed. A null URL or
    one without ``://`` has an empty host and path, and no rule.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    write_rules(rules, f"{folder}/rules")
    with open(f"{folder}/rules", "rb") as file:
        name = f"url-rules-{sha256(file.read() + folder.encode()).hexdigest()[:16]}"
    os.rename(f"{folder}/rules", f"{folder}/{name}")
    pages.sparkSession.sparkContext.addFile(f"{folder}/{name}")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _opened(name)
        for batch in batches:
            row, texts, lengths = [], [], []
            for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                start, host = path.encode(), host.encode()
                if len(host) > known.longest_host:
                    # No rule fits a longer part of the host than this.
                    dot = host.find(b".", len(host) - known.longest_host - 1)
                    host = host[dot + 1 :] if dot >= 0 else b""
                while host:
                    fits = [n for n in known.path_lengths if n <= len(start)]
                    row += [i] * len(fits)
                    texts += [host + start[:n] for n in fits]
                    lengths += fits
                    host = host.partition(b".")[2]
            best: dict[int, tuple[int, int, int]] = {}
            places = known.find(texts, lengths)
            for j in np.flatnonzero(places >= 0):
                size = len(texts[j])
                best[row[j]] = max(best.get(row[j], (0, 0, 0)), (size, size - lengths[j], int(places[j])))
            rule = [known.text(best[i][2]).decode() if i in best else None for i in range(len(batch))]
            verdict = [BLOCK if i in best and known.blocks[best[i][2]] else ALLOW for i in range(len(batch))]
            yield pa.record_batch([batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict)], ["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host().alias("host"), url_path().alias("path"))
    return rows.mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")
