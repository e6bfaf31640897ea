"""Secret scans: passwords, keys and tokens in texts.

All rules are compiled into one automaton (:mod:`forkline.llm.automaton`) that
reads each byte of a text once.  A match that fails its rule's length is
dropped as a whole.

Defined cases: a null text has no secrets.  Matches of one rule never overlap,
those of different rules may.  Offsets count code points.  Rows are handled one
by one, so repeated rows and other columns don't matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.llm.automaton import compile_rules


@dataclass(frozen=True)
class Rule:
    """``part`` is the group of ``pattern`` that must have ``least`` characters; 0 is the whole match."""

    kind: str
    pattern: str
    least: int = 0
    part: int = 0


def either_case(words: str) -> str:
    """A pattern for ``words`` with every letter in upper or lower case."""
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", words)


#: Assignments to telling names, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", either_case("(password|passwd|secret|token|api_?key)") + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)
#: Tokens with public prefixes, signed web tokens and headers of private keys.
MORE_RULES = (
    Rule("hosting", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(text: Column, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """The spans of all secrets in a column of texts, by start and then by order of the rules."""
    automaton = compile_rules([rule.pattern for rule in rules])

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        reader = automaton.reader()
        checks = [re.compile(rule.pattern.encode()) for rule in rules]
        offsets, kinds, bounds = [0], [], []
        for text in texts:
            data = text.as_py() or b""
            found = sorted((start, number, end) for number, start, end in reader.find(data)
                           if not rules[number].least
                           or len(checks[number].fullmatch(data, start, end)[rules[number].part]) >= rules[number].least)
            if found:
                points = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)))
                kinds += [rules[number].kind for _, number, _ in found]
                bounds += [(points[start], points[end]) for start, _, end in found]
            offsets.append(len(kinds))
        starts, ends = np.array(bounds, np.int64).reshape(-1, 2).T
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts), pa.array(ends)], ["kind", "start", "end"]))

    return spans(F.coalesce(text.cast("binary"), F.lit(b"")))
