"""Information-theoretic sanitisation (based on Sánchez and Batet, 2016).

Redacting a protected entity c is not enough if it can be inferred from a nearby term t. Over the corpus's
documents, c has information content -log p(c), of which t reveals the pointwise mutual information (PMI)
log p(c | t) / p(c). Their ratio is the disclosure, which is 1 if t never occurs without c. A term that
reaches the threshold is generalised if its generalisation is safe by the same measure, and otherwise redacted.

Term counts cover all documents and are pre-aggregated in each task before the shuffle. Texts are
shuffled only if the redaction maps are too large to broadcast.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.personal_data.identifiers import Mention, find_identifiers
from routeloom.llm.support.batches import (
    BATCH_BYTES,
    ddl_to_arrow_schema,
    decode_utf8,
    map_batches,
    slices,
)
from routeloom.llm.support.frames import (
    broadcast_if_small,
    stored,
    text_bytes,
    text_digest,
    temp_column_name,
)
from routeloom.llm.support.words import TokenizedTexts, split_words
from routeloom.storage.scratch import Scratch

_CONTEXT_SCHEMA = "digest binary, entity long, terms array<long>, stems array<long>"
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, sanitised string"
)


@dataclass(frozen=True)
class DisclosurePolicy:
    # Terms that reveal at least this fraction of an entity's information content are sanitised.
    max_disclosure: float = 0.9
    # Co-occurrence window: the number of words before and after each mention of an entity.
    context_words: int = 25
    # Minimum distinct texts per entity-term pair. At 1, a word seen only near one entity discloses it.
    min_texts: int = 1
    # Terms are generalised to a prefix of this length, as is done with postcodes.
    stem_characters: int = 3
    # Words to protect in addition to the direct identifiers, such as names or diagnoses.
    protected_words: frozenset[str] = frozenset()


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add `spans`, each with `kind`, `start` and `end` in code points, and the `sanitised` text.

    The kinds are `email`, `ip`, `card`, `phone`, `protected` and `term`; spans are sorted by start, then
    by kind in that order. A disclosing term is sanitised throughout each text where it co-occurs with
    its entity, so texts without entities are unchanged. Spans are replaced with `[EMAIL]`, `[TERM]` and so
    on, and overlapping spans share one placeholder. A generalised term becomes its stem plus an asterisk.

    Null text has no spans and stays null. Duplicate rows all count toward the probabilities, but count
    once toward `min_texts`, and get the same result. Document ids are ignored.
    """
    texts = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    digest_col = temp_column_name()
    actions_col = temp_column_name()
    result_col = temp_column_name()
    with Scratch(docs.sparkSession) as scratch:
        contexts = stored(
            map_batches(texts, _find_neighbours, _CONTEXT_SCHEMA, policy), scratch
        )
        disclosing_pairs = stored(
            _find_disclosing_pairs(texts, contexts, policy, scratch), scratch
        )
        redaction_maps = stored(
            _build_redaction_maps(contexts, disclosing_pairs).toDF(
                digest_col, actions_col
            )
        )
    redaction_maps = broadcast_if_small(redaction_maps, 64 + 16 * F.size(actions_col))
    result_type = pa.struct(ddl_to_arrow_schema(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def redact(texts: pa.Array, term_maps: pa.Array) -> pa.Array:
        rows = zip(decode_utf8(texts), term_maps.to_pylist())
        return pa.array(
            [_redact_text(text, dict(terms or ()), policy) for text, terms in rows],
            result_type,
        )

    joined = docs.join(redaction_maps, text_digest() == F.col(digest_col), "left")
    redacted = joined.withColumn(
        result_col, redact.asNondeterministic()(text_bytes(), actions_col)
    )
    output_columns = {
        "spans": F.col(result_col).spans,
        "sanitised": F.coalesce(F.col(result_col).sanitised, "text"),
    }
    return redacted.withColumns(output_columns).drop(
        digest_col, actions_col, result_col
    )


def _find_disclosing_pairs(
    texts: DataFrame, contexts: DataFrame, policy: DisclosurePolicy, scratch: Scratch
) -> DataFrame:
    """Return the (`entity`, `term`) pairs that reach the disclosure threshold. Stems are scored as separate terms."""
    cooccurrences = contexts.select(
        "digest", "entity", F.explode(F.array_union("terms", "stems")).alias("term")
    )
    distinct_text_count = F.count_distinct("digest").alias("witnesses")
    pairs = cooccurrences.groupBy("entity", "term").agg(
        F.count("*").alias("with_both"), distinct_text_count
    )
    pairs = stored(pairs.where(F.col("witnesses") >= policy.min_texts), scratch)
    entity_counts = stored(
        contexts.groupBy("entity").agg(F.count("*").alias("with_entity")), scratch
    )
    batch_counts = map_batches(
        texts.select("text"),
        _count_terms,
        "term long, documents long",
        policy.stem_characters,
    )
    batch_counts = batch_counts.join(
        broadcast_if_small(stored(pairs.select("term").distinct(), scratch), 32), "term"
    )
    term_counts = stored(
        batch_counts.groupBy("term").agg(F.sum("documents").alias("with_term")), scratch
    )

    information_content = F.log(texts.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    pair_stats = pairs.join(term_counts, "term").join(entity_counts, "entity")
    return pair_stats.where(
        (pmi > 0) & (pmi >= policy.max_disclosure * information_content)
    ).select("entity", "term")


def _build_redaction_maps(
    contexts: DataFrame, disclosing_pairs: DataFrame
) -> DataFrame:
    """For each text with terms to sanitise, build a map from each term to whether its stem is safe."""
    terms = contexts.select(
        "digest",
        "entity",
        F.inline(F.arrays_zip("terms", "stems")).alias("term", "stem"),
    )
    unsafe_stems = disclosing_pairs.select(
        "entity", F.col("term").alias("stem"), F.lit(True).alias("unsafe")
    )
    unsafe_terms = terms.join(disclosing_pairs, ["entity", "term"]).join(
        unsafe_stems, ["entity", "stem"], "left"
    )
    by_term = unsafe_terms.groupBy("digest", "term").agg(
        (F.count("unsafe") == 0).alias("safe")
    )
    return by_term.groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "safe")))
    )


def _find_mentions(text: str, policy: DisclosurePolicy) -> list[Mention]:
    mentions = list(find_identifiers(text))
    if policy.protected_words:
        words = split_words([text])
        for index in np.flatnonzero(
            np.isin(words.hashes, _hash_words(policy.protected_words))
        ):
            mentions.append(
                Mention(
                    words.starts[index],
                    words.ends[index],
                    "protected",
                    f"#{words.hashes[index]}",
                )
            )
    return mentions


@lru_cache(maxsize=1)
def _hash_words(words: frozenset[str]) -> np.ndarray:
    return split_words(list(words)).hashes


def _hash_terms_and_stems(
    words: TokenizedTexts, stem_characters: int
) -> tuple[np.ndarray, np.ndarray]:
    return words.hashes.view(np.int64), words.stems(stem_characters).view(np.int64)


def _find_neighbours(
    batches: Iterator[pa.RecordBatch], policy: DisclosurePolicy
) -> Iterator[list]:
    for batch in slices(batches, "text"):
        texts = zip(batch["digest"].to_pylist(), decode_utf8(batch["text"]))
        yield [
            (digest, *context)
            for digest, text in texts
            for context in _extract_context_terms(text, policy)
        ]


def _extract_context_terms(
    text: str, policy: DisclosurePolicy
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the hashes of each entity in the text, the distinct terms around its mentions, and their stems."""
    if not (mentions := _find_mentions(text, policy)):
        return
    words = split_words([text])
    contexts_by_entity = {}
    terms, stems = _hash_terms_and_stems(words, policy.stem_characters)
    candidates = _find_words_outside_mentions(words, mentions, len(text))
    for mention, position in zip(
        mentions, np.searchsorted(words.starts[candidates], [m.start for m in mentions])
    ):
        context = candidates[
            max(position - policy.context_words, 0) : position + policy.context_words
        ]
        contexts_by_entity.setdefault(mention.entity, []).append(context)
    for entity, contexts in contexts_by_entity.items():
        indices = np.concatenate(contexts)
        indices = indices[np.unique(terms[indices], return_index=True)[1]]
        yield xxhash.xxh64_intdigest(entity) - (1 << 63), terms[indices], stems[indices]


def _find_words_outside_mentions(
    words: TokenizedTexts, mentions: Sequence[Mention], text_length: int
) -> np.ndarray:
    """Return the indices of words that neither start nor end inside a mention."""
    in_mention = np.zeros(text_length, bool)
    for mention in mentions:
        in_mention[mention.start : mention.end] = True
    return np.flatnonzero(~in_mention[words.starts] & ~in_mention[words.ends - 1])


def _count_terms(
    batches: Iterator[pa.RecordBatch], stem_characters: int
) -> Iterator[dict]:
    for chunk in slices(batches, "text", BATCH_BYTES):
        doc_terms = []
        for batch in slices([chunk], "text"):
            words = split_words(decode_utf8(batch["text"]))
            for hashes in _hash_terms_and_stems(words, stem_characters):
                doc_terms.append(hashes[~pd.Index(hashes + words.texts).duplicated()])
        terms, doc_counts = np.unique(np.concatenate(doc_terms), return_counts=True)
        yield {"term": terms, "documents": doc_counts}


def _redact_text(
    text: str, has_safe_stem: Mapping[int, bool], policy: DisclosurePolicy
) -> tuple[list, str | None]:
    """Return the redacted spans and the sanitised text, which is None if there are no spans."""
    mentions = _find_mentions(text, policy)
    edits = [
        (mention.kind, mention.start, mention.end, f"[{mention.kind.upper()}]")
        for mention in mentions
    ]
    if has_safe_stem:
        words = split_words([text])
        terms = words.hashes.view(np.int64)
        candidates = _find_words_outside_mentions(words, mentions, len(text))
        for index in candidates[np.isin(terms[candidates], list(has_safe_stem))]:
            start = words.starts[index]
            end = words.ends[index]
            stem_end = start + policy.stem_characters
            can_generalise = has_safe_stem[terms[index]] and stem_end < end
            edits.append(
                (
                    "term",
                    start,
                    end,
                    f"{text[start:stem_end]}*" if can_generalise else "[TERM]",
                )
            )
    edits.sort(key=lambda edit: edit[1])
    parts, cursor = [], 0
    for _, start, end, replacement in edits:
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return [edit[:3] for edit in edits], (
        "".join([*parts, text[cursor:]]) if edits else None
    )
