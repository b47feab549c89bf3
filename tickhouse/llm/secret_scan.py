"""Secret scans with a trigram inverted index.

A regular expression usually cannot match without certain trigrams. For each
rule these are worked out as a Boolean query. Texts are indexed in segments:
postings say which texts of a segment hold a trigram. Only texts in a query's
intersected postings are matched against its rule; a rule that asks for no
trigram is matched against every text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops, _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickhouse.llm.textbytes import LOWER_ASCII, slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what to match and how long it, or a group of it, must be."""
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# A private key is all from its BEGIN to its END line, however it is wrapped. If
# END is missing, it is the header fields and the base64 body: long pieces, then
# up to two short ones (the last line and a checksum) that are no plain words.
_GAP = r"(?:\\[nrt]|[\s\"'\\>#*,;|])+"
_SHORT = r"(?:[A-Za-z]*[0-9+/=][A-Za-z0-9+/=]*|(?<=[\nn])[A-Za-z]+(?=\s*?(?:[\n\\\"']|\Z)))"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_GAP}(?:(?:Proc-Type|DEK-Info): [^\s\\]+|(?:Version|Comment|Hash|Charset|MessageID): [^\n\\]*))*"
    rf"(?:{_GAP}[A-Za-z0-9+/=]{{20,}})*(?:{_GAP}{_SHORT}){{0,2}})")

RULES = [
    Rule("assign", r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("repository_token", r"github_pat_[A-Za-z0-9_]{60,}"),
    Rule("repository_token", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("package_token", r"npm_[A-Za-z0-9]{36}"),
    Rule("package_token", r"pypi-AgEIcHlwaS5vcmc[A-Za-z0-9_-]{50,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("mail_key", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    Rule("chat_hook", r"https://hooks\.slack\.com/services/T[A-Za-z0-9]+/B[A-Za-z0-9]+/[A-Za-z0-9]{20,}"),
    Rule("url_password", r"://[^\s:/?#@\"'<>]{1,200}:[^\s:/?#@\"'<>]{3,200}@(?=[A-Za-z0-9])"),
]


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """What any match contains, in lower case: one trigram of every set.

    Literal runs give their trigrams. An alternation gives, for each pair of
    branches' first needs, their union. Optional parts end a run."""
    def needs(items) -> list[frozenset[str]]:
        found, run = [], ""
        for op, value in [*items, (None, None)]:
            if op is ops.LITERAL and value < 128:
                run += chr(value).lower()
                continue
            if op is ops.SUBPATTERN and all(o is ops.LITERAL and v < 128 for o, v in value[3]):
                run += "".join(chr(v).lower() for _, v in value[3])
                continue
            found += [frozenset([run[i:i + 3]]) for i in range(len(run) - 2)]
            run = ""
            if op is ops.SUBPATTERN:
                found += needs(value[3])
            elif op is ops.MAX_REPEAT and value[0] > 0:
                found += needs(value[2])
            elif op is ops.BRANCH:
                branches = [needs(b) for b in value[1]]
                if all(branches):
                    found.append(frozenset().union(*(b[0] for b in branches)))
        return found
    return needs(parser.parse(pattern))


class SegmentIndex:
    """Postings of the wanted trigrams over the texts of one segment."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, wanted: dict[str, int], table: np.ndarray):
        self.rows = len(offsets) - 1
        low = LOWER_ASCII[data].astype(np.int32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:] if len(low) > 2 else np.zeros(0, np.int32)
        at = np.flatnonzero(table[codes])
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[row + 1]
        codes, row = codes[at[inside]], row[inside]
        self.postings = {gram: np.unique(row[codes == code]) for gram, code in wanted.items()}

    def candidates(self, query: list[frozenset[str]]) -> np.ndarray:
        rows = np.arange(self.rows)
        for any_of in query:
            rows = np.intersect1d(rows, np.unique(np.concatenate([self.postings[g] for g in any_of])), True)
        return rows


def _scan(rules: list[Rule]):
    def run(batches):
        queries = [required_trigrams(r.pattern) for r in rules]
        # A run of at least so many characters can be asked for in the pattern.
        compiled = [re.compile(r.pattern[:-1] + "{%d,}" % r.min_length
                               if r.pattern.count("[") == 1 and r.pattern[0] == "[" and r.pattern.endswith("]+")
                               else r.pattern) for r in rules]
        wanted = {g: ord(g[0]) << 16 | ord(g[1]) << 8 | ord(g[2]) for q in queries for s in q for g in s}
        table = np.zeros(1 << 24, dtype=bool)
        table[list(wanted.values())] = True
        for batch, data, offsets in slices(batches, "text"):
            index = SegmentIndex(data, offsets, wanted, table)
            texts, found = {}, [[] for _ in range(index.rows)]
            for kind, (rule, query, pattern) in enumerate(zip(rules, queries, compiled)):
                for row in index.candidates(query).tolist():
                    if row not in texts:
                        texts[row] = data[offsets[row]:offsets[row + 1]].tobytes().decode()
                    for m in pattern.finditer(texts[row]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                            found[row].append((m.start(), kind, m.end()))
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns)), pa.array(spans, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                [*batch.schema.names, "spans"])
    return run


def find_secrets(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None,
                 spans_col: str = "spans") -> DataFrame:
    """Every row of ``docs`` with a new column ``spans_col``.

    It holds every match as ``(kind, start, end)``, in code points with
    the end exclusive, ordered by start and then by the order of ``rules``.
    Matches of one kind do not overlap; a match that is too short is dropped,
    not looked into again. A null text has no secrets and stays null. A column
    named ``spans_col`` is replaced; all others pass through unchanged."""
    others = F.struct(F.lit(0).alias("none"), *(c for c in docs.columns if c not in (text_col, spans_col)))
    rows = docs.select(F.col(text_col).alias("text"), others.alias("rest"))
    rest_type = rows.schema["rest"].dataType.simpleString()
    found = rows.mapInArrow(_scan(rules or RULES), f"text string, rest {rest_type},"
                                                   " spans array<struct<kind:string,start:int,end:int>>")
    return found.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c)
                          for c in docs.columns if c != spans_col), F.col("spans").alias(spans_col))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets. Of
    spans that overlap, the first names the whole stretch."""
    done = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">")))
            .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))) \
        .otherwise(text)
