"""Identify a text's language by comparing its compressed size under per-language dictionaries."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.support.batches import ddl_to_arrow_schema, prepare_executors
from routeloom.llm.support.frames import stored, text_bytes, temp_column_name

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_EXCERPT_CHARACTERS = 256
# Compress in frames of this size, because back-references within a long text soon outweigh the dictionary.
_FRAME_BYTES = 2048
# Lower levels use greedy matching, which makes the compressed size less sensitive to the dictionary.
_COMPRESSION_LEVEL = 7
_RESULT_SCHEMA = "lang_pred string, score double, rejected boolean"


def fit_dictionaries(
    labelled_docs: DataFrame, samples: int = 512, max_languages: int = 512
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang` from short excerpts of up to `samples` distinct texts.

    Texts and excerpts are sampled by hash, so duplicates and row order do not affect the result.
    Rows with no language or no letters are ignored. The model takes about 128 KB per language.
    Raises ValueError if there are more than `max_languages` languages.
    """
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = texts.select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    sampled_hashes = _prefilter_sample(
        stored(texts.select("lang", "draw").distinct()), samples, max_languages
    )
    start = (
        F.pmod(
            "draw", F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpt = F.substring("text", start, _EXCERPT_CHARACTERS).cast("binary")
    excerpts = (
        texts.join(F.broadcast(sampled_hashes), ["lang", "draw"])
        .select("lang", "draw", excerpt)
        .distinct()
    )
    by_language: dict[str, list[bytes]] = {}
    for language, _, content in sorted(excerpts.collect()):
        by_language.setdefault(language, []).append(content)
    return {
        language: _decode_lowercase(b" ".join(parts[:samples])).encode()
        for language, parts in by_language.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected`, computed from each row's full `text` alone, without a shuffle.

    The prediction is the language whose dictionary compresses the lowercased text best, with ties broken
    by name. The score, from 0 to 1, is the fraction of bytes saved relative to the runner-up, or to
    compression without a dictionary if there is only one language. Scores below `min_margin` are rejected.
    If the text is null or has no letters, or there are no dictionaries, the row is rejected as `und` with score 0.
    """
    prepare_executors(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    result_type = pa.struct(ddl_to_arrow_schema(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(model.value)
        for texts in batches:
            predictions = (classifier.guess(text.as_py()) for text in texts)
            results = [
                (*pred, pred[1] < min_margin) if pred else (UNDETERMINED, 0.0, True)
                for pred in predictions
            ]
            yield pa.array(results, result_type)

    result_col = temp_column_name()
    # Mark the UDF nondeterministic to prevent filter pushdown, which would compress every text twice.
    classified = docs.withColumn(
        result_col, classify.asNondeterministic()(text_bytes())
    )
    return classified.withColumns(
        {field.name: F.col(result_col)[field.name] for field in result_type}
    ).drop(result_col)


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows rejected by `identify_languages`, preserving the input columns."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(wrapped, dictionaries, min_margin)
        .filter("NOT rejected")
        .select("row.*")
    )


def _prefilter_sample(
    text_hashes: DataFrame, samples: int, max_languages: int
) -> DataFrame:
    """Keep roughly the `2 * samples` smallest hashes per language.

    A threshold filter avoids ranking an entire language in a single task.
    """
    counts = stored(text_hashes.groupBy("lang").count())
    if (language_count := counts.count()) > max_languages:
        raise ValueError(
            f"The labels name {language_count} languages; raise max_languages if that is intended"
        )
    is_sampled = F.col("draw") / float(1 << 63) * F.col("count") < 2 * samples + 32
    return stored(
        text_hashes.join(F.broadcast(counts), "lang").filter(is_sampled).drop("count")
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._compressors = {
            language: _build_compressor(content)
            for language, content in dictionaries.items()
        }
        self._plain = _build_compressor(b"")

    def guess(self, text: bytes) -> tuple[str, float] | None:
        normalized = _decode_lowercase(text)
        if not self._compressors or not any(map(str.isalpha, normalized)):
            return None
        text = normalized.encode()
        frames = [
            text[start : start + _FRAME_BYTES]
            for start in range(0, len(text), _FRAME_BYTES)
        ]
        sizes = sorted(
            (_compressed_size(compressor, frames), language)
            for language, compressor in self._compressors.items()
        )
        best_size, language = sizes[0]
        runner_up_size = (
            sizes[1][0] if len(sizes) > 1 else _compressed_size(self._plain, frames)
        )
        return language, max(1 - best_size / runner_up_size, 0.0)


def _decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, frames: list[bytes]) -> int:
    return sum(len(compressor.compress(frame)) for frame in frames)
