"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is assigned the language whose
dictionary compresses it to the fewest bytes.
"""

import string
from collections.abc import Mapping

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from daybook.llm.documents import document_key, with_struct_fields
from daybook.llm.text_functions import make_text_udf

UNDETERMINED = "und"
PASSAGE_CHARS = 256
MAX_LANGUAGES = 500

# Compress in segments and sum the sizes; a long text would otherwise match itself, not the dictionary.
SEGMENT_BYTES = 2048

# Without trailing padding, Zstandard stores very short inputs uncompressed with any dictionary.
_PADDING = bytes(48)
_NOT_LETTERS = (string.punctuation + string.digits).encode()


def train_dictionaries(
    examples: DataFrame, sample_size: int = 1000
) -> dict[str, bytes]:
    """Build a compression dictionary for each non-null ``lang`` in ``examples`` that has text.

    Samples about ``sample_size`` documents per language, then at most ``sample_size`` distinct
    passages of up to ``PASSAGE_CHARS`` characters from anywhere in those documents, which bounds
    the dictionary size. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = examples.filter(col("lang").isNotNull())
    counts = labelled.groupBy("lang").count()
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages")

    sampled = (
        labelled.select("lang", "text", xxhash64(document_key()).alias("lot"))
        .join(broadcast(counts), "lang")
        .filter(pmod("lot", "count") < sample_size)
    )
    chunks = regexp_extract_all("text", lit(f"[^\n]{{1,{PASSAGE_CHARS}}}"), 0)
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    passages = (
        sampled.select("lang", explode(chunks).alias("passage"))
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
    )
    dictionaries = {}
    for row in sorted(passages.collect(), key=lambda row: (row.lang, row.place)):
        dictionaries.setdefault(row.lang, []).append(_normalize_text(row.passage))
    return {lang: b"".join(parts) for lang, parts in dictionaries.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each row's full ``text``.

    The score is the margin: the fraction of bytes the best dictionary saves over the runner-up, or
    over using no dictionary if there is only one. Texts scoring below ``min_margin``, such as those
    in mixed or unknown languages, are rejected but still get a prediction. Ties are broken
    alphabetically.

    Null or empty texts, texts without letters, and all texts when there are no dictionaries are
    labelled ``und``, scored 0 and rejected. Ids are not used, so null ids and duplicate rows need
    no special handling. Empty input returns no rows. Other columns are passed through, unless they
    share a name with an output column.
    """
    return with_struct_fields(docs, _predict_language(docs, dictionaries, min_margin))


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return the rows that ``identify_language`` doesn't reject, with all columns unchanged."""
    return docs.filter(~_predict_language(docs, dictionaries, min_margin)["rejected"])


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    compressors = {}

    def predict(text: str) -> tuple[str, float, bool]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        content = _normalize_text(text)
        sizes = [
            (_compressed_size(content, compressor), lang)
            for lang, compressor in compressors.items()
        ]
        (best_size, lang), *others = sorted(sizes)
        baseline_size = (
            others[0][0]
            if others
            else _compressed_size(content, _build_compressor(b""))
        )
        margin = max(1 - best_size / baseline_size, 0.0)
        return lang, margin, margin < min_margin

    def predict_batch(texts: list[str]) -> list[tuple[str, float, bool]]:
        if not compressors:
            compressors.update(
                {
                    lang: _build_compressor(sample)
                    for lang, sample in broadcast_dicts.value.items()
                }
            )
        return [predict(text) for text in texts]

    return make_text_udf(
        predict_batch, "lang_pred string, score double, rejected boolean"
    )("text")


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, strip ASCII digits and punctuation, and prefix each word with one space."""
    return b" " + b" ".join(text.lower().encode().translate(None, _NOT_LETTERS).split())


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=21,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _compressed_size(content: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the compressed size in bytes (at least 1), excluding frame and padding overhead."""
    overhead = len(compressor.compress(_PADDING))
    starts = range(0, len(content), SEGMENT_BYTES)
    segments = (
        content[start : start + SEGMENT_BYTES] + b" " + _PADDING for start in starts
    )
    return max(
        sum(len(compressor.compress(segment)) - overhead for segment in segments), 1
    )
