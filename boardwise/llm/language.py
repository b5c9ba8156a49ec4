"""Language identification by compression.

Each language gets a raw-content zstandard dictionary of text samples. A text is
compressed against every dictionary, in blocks, so that the dictionary counts for
long texts too; the smallest sum names the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
BLOCK = 2048


def language_dictionaries(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                          pieces: int = 128, piece_chars: int = 256) -> dict[str, bytes]:
    """Sample text for each language: at most ``pieces`` pieces of ``piece_chars`` characters each.

    The texts of a language are dealt into ``pieces`` groups by their hash; the text
    with the smallest hash of each group gives one piece from a place that the hash
    names. So the sample covers the whole table, whatever its size and order, and
    only the pieces reach Spark's driver. Rows without language or text are left
    out. The most common language comes first, which decides ties.
    """
    text, order = F.col(text_col), F.xxhash64(text_col)
    place = (F.pmod(F.shiftright(order, 9), F.greatest(F.length(text) - piece_chars, F.lit(1))) + 1).cast("int")
    rows = (
        docs.where(F.col(lang_col).isNotNull() & (F.length(text) > 0))
        .select(F.col(lang_col).alias("lang"), order.alias("order"), F.lower(text.substr(place, F.lit(piece_chars))).alias("piece"))
        .groupBy("lang", F.pmod("order", F.lit(pieces)).alias("part"))
        .agg(F.min_by("piece", "order").alias("piece"), F.count("*").alias("n"))
        .orderBy("lang", "part").collect()
    )
    counts: dict[str, int] = {}
    samples: dict[str, list[str]] = {}
    for row in rows:
        counts[row.lang] = counts.get(row.lang, 0) + row.n
        samples.setdefault(row.lang, []).append(row.piece)
    return {lang: "\n".join(samples[lang]).encode() for lang in sorted(counts, key=lambda x: (-counts[x], x))}


def identify_language(dictionaries: dict[str, bytes], text: Column, min_margin: float = 0.002) -> Column:
    """The language of a whole text: ``struct<language string, score double, accepted boolean>``.

    ``score``, from 0 to 1, is how much smaller the text gets with the best
    dictionary than with the next; with one language only it is 1. A text is not
    accepted when that margin is below ``min_margin``. A text that is null or has no
    letter is ``und``, scores 0 and is not accepted.
    """
    @arrow_udf("struct<language: string, score: double, accepted: boolean>")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {language: _compressor(sample) for language, sample in dictionaries.items()}
        for batch in texts:
            yield pa.array([_classify(t, compressors, min_margin) for t in batch.to_pylist()],
                           pa.struct({"language": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}))

    return identify(text)


def _compressor(sample: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=15, search_log=2, min_match=4, strategy=zstandard.STRATEGY_LAZY,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=known).compress


def _classify(text: str | None, compressors: dict, min_margin: float) -> dict:
    if not text or not compressors or not any(map(str.isalpha, text)):
        return {"language": UNKNOWN, "score": 0.0, "accepted": False}
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]
    sizes = {language: sum(len(compress(b)) for b in blocks) for language, compress in compressors.items()}
    best = min(sizes, key=sizes.get)
    rest = [n for language, n in sizes.items() if language != best]
    score = 1 - sizes[best] / min(rest) if rest else 1.0
    return {"language": best, "score": score, "accepted": score >= min_margin}
