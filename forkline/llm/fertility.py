"""Quality rules: how well public vocabularies fit a text.

A vocabulary made on ordinary writing needs more tokens for text that isn't.
Three measures of a text's tokens show it: characters per token, the share of
tokens that stand for single bytes, and the entropy of the token distribution.
A text is kept if each measure is within the band of its script.

Short texts can't reach a high entropy: n tokens have log2(n) bits at most.  So
the floor is a share of that, up to a fixed number of bits.

Texts with too few words or too many repeated passages are rejected before.

Defined cases: a null text has no words and is rejected like an empty one.  A
text is judged by its script with the most letters; without letters by the
band of other scripts.  Rows are judged one by one, so repeated rows and other
columns don't matter.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.llm.words import WordTable, groups, shared_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

#: Scripts by the first byte of their letters in UTF-8.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD4),
    "semitic": range(0xD7, 0xDC),
    "indic": [0xE0],
    "east_asian": range(0xE3, 0xEE),
}


@dataclass(frozen=True)
class Band:
    """What a kept text's tokens measure: bounds on characters per token, the most byte tokens, the least entropy."""

    least_chars: float
    most_chars: float
    most_bytes: float
    entropy_share: float = 0.7
    entropy_bits: float = 5.5


#: The vocabulary splits scripts other than Latin and Cyrillic into ever fewer characters and more bytes.
BANDS = {
    "latin": Band(1.6, 8.0, 0.1),
    "greek": Band(0.8, 6.0, 0.3),
    "cyrillic": Band(1.2, 8.0, 0.1),
    "semitic": Band(0.6, 6.0, 0.6),
    "indic": Band(0.3, 6.0, 0.9),
    "east_asian": Band(0.3, 4.0, 0.9),
    "other": Band(0.5, 8.0, 0.5),
}

MEASURES = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
            "script:string,n_tokens:bigint,byte_tokens:bigint,entropy:double>")


class PieceTable(WordTable):
    """Token ids per word, and which ids stand for single bytes (``single``)."""

    def __init__(self, vocabulary: str):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids = pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return lengths, np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))

        self.single = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        super().__init__(encode)


def repeated_words(numbers: np.ndarray, window: int = WINDOW_WORDS) -> int:
    """How many words lie in windows of ``window`` words that occur twice or more."""
    if len(numbers) <= window:
        return 0
    # Each word becomes a random number, each window their sum weighted by odd constants.
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    count = len(numbers) - window + 1
    windows, weight = np.zeros(count, np.uint64), 1
    for place in range(window):
        windows += mixed[place:place + count] * np.uint64(weight)
        weight = weight * 0x94D049BB133111EB % 2 ** 64
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(numbers) + 1, np.int64)
    found = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    edges[found] += 1
    edges[found + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: Column, vocabulary: str) -> Column:
    """Counts of words, lines and repeats and the token measures of every text; see :data:`MEASURES`."""
    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        table = shared_table(vocabulary, lambda: PieceTable(vocabulary))
        single = table.single
        texts, rows = texts.to_pylist(), []
        for start, stop in groups(texts):
            words = [text.split() for text in texts[start:stop]]
            numbers = table.number(list(chain.from_iterable(words)))
            at = 0
            for text, own in zip(texts[start:stop], words):
                mine = numbers[at:at + len(own)]
                at += len(own)
                seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                lines = [line for line in text.split(b"\n") if line and not line.isspace()]
                letters = {script: int(seen[list(leads)].sum()) for script, leads in SCRIPTS.items()}
                script = max(letters, key=letters.get)
                ids, _ = table.rows(mine)
                counts = np.bincount(ids, minlength=len(single))
                shares = counts[counts > 0] / max(len(ids), 1)
                rows.append((
                    len(own), int(seen.sum() - seen[0x80:0xC0].sum() - seen[9:14].sum() - seen[32]),
                    int(seen[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(mine),
                    script if letters[script] else "other", len(ids), int(counts[single].sum()),
                    float(-(shares * np.log2(shares)).sum())))
        columns = list(zip(*rows)) or [()] * 9
        kinds = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.int64(), pa.float64()]
        names = [part.split(":")[0] for part in MEASURES[7:-1].split(",")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measures(F.coalesce(text.cast("binary"), F.lit(b"")))


def base_failed(measures: Column) -> Column:
    """Whether a text has too few words or too many in repeated passages."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])


def fits(measures: Column, bands: Mapping[str, Band] = BANDS) -> Column:
    """Whether all token measures are within the band of the text's script."""
    tokens = measures["n_tokens"]
    verdict = F.lit(False)
    for script, band in bands.items():
        chars = measures["word_chars"] / tokens
        floor = F.least(F.lit(band.entropy_bits), band.entropy_share * F.log2(tokens))
        within = (chars.between(band.least_chars, band.most_chars) & (measures["byte_tokens"] <= band.most_bytes * tokens)
                  & (measures["entropy"] >= floor))
        verdict = F.when(measures["script"] == script, within).otherwise(verdict)
    return F.coalesce(verdict, F.lit(False))


def keep_fitting(docs: DataFrame, vocabulary: str, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """The documents that pass all rules, with the columns of ``docs``."""
    judged = docs.select(F.struct("*").alias("document"), measure(docs["text"], vocabulary).alias("m"))
    return judged.filter(~base_failed(F.col("m")) & fits(F.col("m"), bands)).select("document.*")
