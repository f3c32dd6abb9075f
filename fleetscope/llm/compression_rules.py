"""Quality rules on compressibility.

Text that says the same thing over and over compresses far too well, and encoded or
random data hardly at all. Both are told from prose by zstandard's ratio of compressed
to plain bytes, over the whole document and over chunks that cover all of it. Short texts
compress less, so every length band has limits of its own.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# (bytes from, least ratio, largest ratio) of a whole document. The largest lies between
# what prose and what base64 text of that length come to.
LENGTH_BANDS = (
    (0, 0.0, 9.9),
    (128, 0.40, 0.97),
    (160, 0.40, 0.93),
    (192, 0.40, 0.88),
    (256, 0.40, 0.84),
    (384, 0.40, 0.79),
    (512, 0.36, 0.75),
    (1024, 0.36, 0.69),
    (2048, 0.32, 0.66),
    (16384, 0.26, 0.62),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (0.25, 0.72)
# Share of a document's bytes that may lie in chunks outside the band.
ODD_CHUNK_SHARE = 0.25
LEVEL = 3

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_odd_chunks long, in_band boolean"
)
SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 3


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + width - max(i, covered)
            covered = i + width
    return total


def length_limits(size: int) -> tuple[float, float]:
    """Least and largest ratio of a text of ``size`` bytes."""
    return LENGTH_BANDS[bisect_right([b[0] for b in LENGTH_BANDS], size) - 1][1:]


def compression_verdict(raw: bytes, compressor) -> tuple[float, int, int, bool]:
    """Whole-document ratio, chunks, chunks outside the band, and whether all is well.

    The last chunk is what the full ones leave, judged by the limits for its length.
    """
    if not raw:
        return 0.0, 0, 0, True
    ratio = len(compressor.compress(raw)) / len(raw)
    least, most = length_limits(len(raw))
    starts = range(0, len(raw), CHUNK_BYTES)
    odd, odd_bytes = 0, 0
    for start in starts:
        chunk = raw[start : start + CHUNK_BYTES]
        part = ratio if len(starts) == 1 else len(compressor.compress(chunk)) / len(chunk)
        low, high = CHUNK_BAND if len(chunk) == CHUNK_BYTES else length_limits(len(chunk))
        if not low <= part <= high:
            odd += 1
            odd_bytes += len(chunk)
    fine = least <= ratio <= most and odd_bytes <= ODD_CHUNK_SHARE * len(raw)
    return ratio, len(starts), odd, fine


def measure(text: str | None, compressor) -> tuple:
    text = text if isinstance(text, str) else ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        *compression_verdict(raw, compressor),
    )


def apply_quality_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every whole text and judge it.

    Adds the columns of ``MEASURES``, ``base_failed`` (fewer than 50 words, or over half
    the words in repeated windows) and ``kept`` (neither that nor out of band),
    replacing input columns of those names. A null text counts as empty and fails.
    Equal texts get equal verdicts; an empty table gives an empty result.
    """

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pd.DataFrame([measure(t, compressor) for t in texts], columns=names)

    names = [field.split()[0] for field in MEASURES.split(", ")]
    taken = {*names, "base_failed", "kept"}
    found = docs.select(F.struct(*docs.columns).alias("row"), measures(text).alias("found"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        found.select(
            *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in taken],
            *[F.col("found").getField(n).alias(n) for n in names],
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("in_band"))
    )
