"""Passwords, keys and tokens left in texts.

Three patterns give the base findings. Beyond them, strings near a word such
as "key" or "auth" are weighed by compression: a compressor primed with common
identifiers and the text around the string is asked how many bytes the string
adds. Names and prose add few, random strings nearly all of theirs.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.storage import map_batches, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORD = re.compile("passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that make a string after them worth weighing, and how far behind it they may stand.
SENSITIVE = re.compile(r"passw|secret|token|key|auth|credential|private|bearer|signature", re.ASCII | re.IGNORECASE)
REACH = 80
# A string may follow '=', as in NAME=value; at its end, '=' is padding.
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}")
WHOLE = re.compile(r"[A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
CONTEXT = 2048  # characters before and after a string that the compressor sees first
NOVEL_BITS = 5.0  # a character of random base-64 text carries 6, of names and prose 1 to 4

IDENTIFIERS = """
abstract access account action address admin after alias algorithm amount api append application argument array async
attribute auth authorization await backend balance base before begin bool boolean branch buffer build button byte cache
callback case catch char check child class client close cluster code collection color column command comment commit
config connection const constructor container content context continue controller copy count create credential current
data database date debug default delete description device directory disable display document domain double element
email enable encode endpoint engine entity entry enum environment error event example exception execute export extends
factory false field file filter final find first float folder format function generate handler hash header height
host http https identifier image import index info init input insert instance integer interface internal item json key
label language last layout length level library limit list load local location logger long main manager map master
match message method middleware model module name namespace network node null number object offset operation option
order output package page param parent password path pattern payload permission port prefix previous print private
process production project property protected protocol provider proxy public query queue random range read record
""".split()


def weigher():
    """A function of (text, start, end): bits that each character of the string adds to its surroundings."""
    import zstandard

    names = " ".join(f"{w} {w.capitalize()} get_{w} {w}_id {w.upper()}" for w in IDENTIFIERS)
    primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(names.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def bits(text: str, start: int, end: int) -> float:
        around = (text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]).encode("utf-8", "replace")
        string = text[start:end].encode()
        return 8 * (len(primed.compress(around + string)) - len(primed.compress(around))) / len(string)

    return bits


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of the findings of the three patterns, in order."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if ASSIGN_WORD.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(found)


def novel_spans(text: str, taken: list[tuple[int, int, int]], bits) -> list[tuple[int, int, int]]:
    """Incompressible strings shortly after a sensitive word that no base finding touches."""
    found, seen = [], -1
    for word in SENSITIVE.finditer(text):
        for m in STRING.finditer(text, max(word.end(), seen), word.end() + REACH + 16):
            if m.start() > word.end() + REACH:
                break
            seen = end = WHOLE.match(text, m.start()).end()
            if not any(a < end and m.start() < b for a, _, b in taken) and bits(text, m.start(), end) >= NOVEL_BITS:
                found.append((m.start(), 3, end))
    return found


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of each kind, the base findings' digest and all findings as ``kind:start:end`` in code points.

    Null texts are empty and hold nothing; repeated rows are scanned one by one.
    """

    def work(batches):
        bits = weigher()
        for batch in slices(batches):
            rows = []
            for content in batch["text"].to_pylist():
                base = base_spans(content or "")
                novel = novel_spans(content or "", base, bits)
                kinds = [k for _, k, _ in base]
                rows.append((*map(kinds.count, range(3)), len(novel), hashlib.sha256(listed(base).encode()).hexdigest(), listed(sorted(base + novel))))
            n_assign, n_access, n_hex, n_novel, digest, spans = zip(*rows)
            yield {"key": batch["key"], "n_assign": n_assign, "n_access": n_access, "n_hex": n_hex, "n_novel": n_novel, "base_sha256": digest, "spans": spans}

    kind = docs.schema[key].dataType.simpleString()
    scanned = map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), work, f"key {kind}, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")
    return scanned.withColumnRenamed("key", key)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; other columns and null texts stay."""

    def work(batches):
        bits = weigher()
        for batch in slices(batches, text):
            clean = []
            for content in batch[text].to_pylist():
                spans = base_spans(content or "")
                spans = sorted(spans + novel_spans(content or "", spans, bits))
                parts, at = [], 0
                for start, _, end in spans:
                    if end > at:
                        parts += [content[at:start], mask] if start >= at else []
                        at = end
                clean.append(content if not spans else "".join(parts) + content[at:])
            yield {name: batch[name] for name in batch.schema.names} | {text: clean}

    return map_batches(docs, work, docs.schema)
