"""Quality filtering by perplexity under an interpolated modified Kneser-Ney model trained on trusted text.

Let r be the ratio of a discounted count to its context's discount mass, and let the backoff weight g be that mass
divided by the context's total count. Interpolation is then p(w | h) = g(h) * (r(h w) + p(w | shorter h)), so a
text's log probability is a sum of one independently computable term per n-gram. Model counts and document n-grams
are joined in shards that co-locate all orders. The shard key is the last word, or the last two if the last word is
frequent. The weights of the frequent words themselves are replicated to every shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.errors import require
from gustline.llm import arrays
from gustline.llm.frames import (
    DOC_ID,
    LANG,
    TEXT,
    UNDETERMINED_LANG,
    broadcast_if_small,
    hash_to_unit_interval,
    stored,
)
from gustline.llm.hashed_keys import HashIndex
from gustline.llm.ngram_counts import (
    BEGIN,
    NgramCodec,
    NgramCounts,
    hash_ngrams,
    unpack_counts,
)
from gustline.llm.packed_arrays import (
    group_by_selected_shards,
    pack,
    pack_dictionary_encoded,
    unpack,
    unpack_dictionary_encoded,
)
from gustline.operators.quantiles import VALUE, compute_order_statistics

# Message kinds, in the order a shard receives them: model n-grams, model contexts, then document n-grams.
_NGRAMS, _CONTEXTS, _REQUESTS = range(3)
_MESSAGE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("lane", "kind", "order", "size", "origin")),
        *(
            (name, pa.binary())
            for name in ("keys", "hashes", "ratios", "shares", "numbers", "doc_ids")
        ),
    ]
)

# A shard's response to the requesting task. It stays packed because one row per document and shard would
# approach one row per word.
_SUM_COLUMNS = (DOC_ID, "n_tokens", "units")
_RESPONSE_SCHEMA = "origin bigint, doc_id binary, n_tokens binary, units binary"

# Terms are summed in fixed point, as integer multiples of this unit, so the result is independent of their order.
_LOG_UNIT = 2.0**-24

# A hot shard, with more lookups than this factor times `shard_ngrams`, is replicated across several lanes (tasks).
# Load is estimated from a sample of the documents. Sampling only affects task assignment; every document is scored.
_LANE_FACTOR = 8
_DEMAND_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class _UnigramStats:
    """Statistics shared by all unigrams: discount mass, backoff weight, and uniform base probability."""

    set_aside: float
    share: float
    even: float


def filter_by_perplexity(
    docs: DataFrame, model: NgramCounts, keep_share: float = 0.9
) -> DataFrame:
    """Return one row per `doc_id` with `lang`, `n_tokens`, `perplexity`, the language's `threshold`, and `kept`.

    The threshold is the exact `keep_share` quantile of perplexity per language; documents at the threshold are
    kept. A null language becomes `und`. Null or wordless texts have a null perplexity and are not kept. With an
    empty model, all other documents tie. Rows with the same id are scored as one document under their
    alphabetically first language, and rows with a null id are dropped. Other columns are ignored.
    """
    require(0 < keep_share <= 1, "keep_share must be above 0 and at most 1")
    language = coalesce(F.min(LANG), lit(UNDETERMINED_LANG)).alias(LANG)
    languages = docs.where(col(DOC_ID).isNotNull()).groupBy(DOC_ID).agg(language)
    scored_df = stored(
        languages.join(compute_perplexities(docs, model), DOC_ID, "left")
    )
    perplexities = scored_df.select(
        DOC_ID, LANG, col("perplexity").alias(VALUE)
    ).dropna()
    quantile = lit(keep_share).cast("decimal(10, 9)")
    order_stats = compute_order_statistics(
        perplexities,
        [LANG],
        lambda count: [ceil(count * quantile).cast("bigint") - 1],
        spread_by=DOC_ID,
    )
    thresholds = stored(order_stats.select(LANG, col("picked")[0].alias("threshold")))
    is_kept = coalesce(col("perplexity") <= col("threshold"), lit(False))
    return scored_df.join(broadcast_if_small(thresholds), LANG, "left").select(
        DOC_ID,
        LANG,
        zeroifnull("n_tokens").alias("n_tokens"),
        "perplexity",
        "threshold",
        is_kept.alias("kept"),
    )


def compute_perplexities(docs: DataFrame, model: NgramCounts) -> DataFrame:
    """Return `doc_id`, `n_tokens` (words plus the END marker) and `perplexity` per document with an id and words."""
    arrays.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(DOC_ID).cast("bigint"), arrays.sanitize_text(TEXT).alias(TEXT)
    ).dropna(subset=DOC_ID)
    codec = model.coder
    shard_load = np.zeros(model.coder.n_shards)
    one_lane_per_shard = _assign_lanes(range(codec.n_shards), shard_load)
    sampled_requests = _build_requests(
        texts.where(hash_to_unit_interval(DOC_ID) < _DEMAND_SAMPLE_FRACTION),
        codec,
        one_lane_per_shard,
    )
    for shard, size in sampled_requests.groupBy("lane").sum("size").collect():
        shard_load[shard] = (
            size
            / _DEMAND_SAMPLE_FRACTION
            / (_LANE_FACTOR * codec.settings.shard_ngrams)
        )

    unigram_stats = _compute_unigram_stats(model)
    n_passes = min(codec.settings.passes, codec.n_shards, int(shard_load.sum()) + 1)
    lanes_per_pass = (
        _assign_lanes(range(first_shard, codec.n_shards, n_passes), shard_load)
        for first_shard in range(n_passes)
    )
    partial_sums = reduce(
        DataFrame.union,
        (
            stored(_compute_partial_sums(texts, model, unigram_stats, lanes))
            for lanes in lanes_per_pass
        ),
    )
    perplexity = exp(-_LOG_UNIT * F.sum("units") / F.sum("n_tokens"))
    return partial_sums.groupBy(DOC_ID).agg(
        F.sum("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
    )


def _assign_lanes(shards: range, shard_load: np.ndarray) -> dict[int, range]:
    """Assign each shard a range of lane ids based on its load, with at least one per shard. Each lane is one task."""
    bounds = arrays.lengths_to_offsets(
        np.maximum(np.ceil(shard_load[shards]), 1).astype(np.int64)
    )
    return dict(zip(shards, starmap(range, pairwise(bounds.tolist())), strict=True))


def _compute_partial_sums(
    texts: DataFrame,
    model: NgramCounts,
    unigram_stats: _UnigramStats,
    lanes: dict[int, range],
) -> DataFrame:
    """Sum token counts and log-probability terms per document and requesting task, over the shards in `lanes`."""
    codec = model.coder
    messages = _build_requests(texts, model.coder, lanes)
    for order in model.shards:
        messages = messages.union(_weights(model, order, unigram_stats, lanes))
    responses = (
        messages.repartitionById(sum(map(len, lanes.values())), col("lane").cast("int"))
        .sortWithinPartitions("lane", "kind")
        .mapInArrow(
            lambda batches: _process_requests(batches, codec, unigram_stats),
            _RESPONSE_SCHEMA,
        )
    )
    return responses.groupBy("origin").applyInArrow(
        _aggregate_responses, "doc_id bigint, n_tokens bigint, units bigint"
    )


def _compute_unigram_stats(model: NgramCounts) -> _UnigramStats:
    """Compute unigram statistics. The uniform distribution covers the vocabulary, END, and one unknown-word token."""
    columns = (col("rare")[0], col("rare")[1], "size", "total")
    n_once, n_twice, size, total = (
        model.shards[1].agg(*(zeroifnull(F.sum(column)) for column in columns)).first()
    )
    discount_mass = math.sumprod(
        model.discounts[1], (n_once, n_twice, size - n_once - n_twice)
    )
    return _UnigramStats(
        discount_mass, discount_mass / total if total else 1.0, 1 / (model.n_types + 2)
    )


def _build_messages(
    df: DataFrame, build_fn: Callable[[pa.RecordBatch], Iterator[list[dict]]]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)
            for batch in batches
            for messages in build_fn(batch)
        )
        arrays.release_memory()

    return df.mapInArrow(map_batches, from_arrow_schema(_MESSAGE_SCHEMA))


def _weights(
    model: NgramCounts,
    order: int,
    unigram_stats: _UnigramStats,
    lanes: dict[int, range],
) -> DataFrame:
    """Build messages with one order's ratios and backoff weights for every lane of the shards that need them."""
    codec = model.coder
    discounts = np.array([0, *model.discounts[order]])

    def route_to_lanes(
        kind: int, ngrams: np.ndarray, **columns: np.ndarray
    ) -> list[dict]:
        shards = codec.scoring_shards(ngrams)
        broadcast_shard = codec.n_shards
        messages = []
        if len(ngrams) == 1:
            shards[~codec.is_hashed(ngrams[0])] = broadcast_shard
        target_lanes = lanes | {broadcast_shard: range(sum(map(len, lanes.values())))}
        for shard, indices in group_by_selected_shards(shards, target_lanes):
            packed_indices, message = codec.pack(ngrams, indices)
            message |= {
                name: pack_dictionary_encoded(values[packed_indices])
                for name, values in columns.items()
            }
            messages += [
                message | {"lane": lane, "kind": kind, "order": len(ngrams)}
                for lane in target_lanes[shard]
            ]
        return messages

    def build_batch_messages(batch: pa.RecordBatch) -> Iterator[list[dict]]:
        for ngrams, counts in unpack_counts(batch, codec):
            ngram_discounts = discounts[np.minimum(counts, 3)]
            if order == 1:
                discount_mass = unigram_stats.set_aside
                backoffs = np.full(len(counts), unigram_stats.share)
            else:
                context_ids = HashIndex(hash_ngrams(ngrams[:-1])).standing_for
                unique_contexts = np.flatnonzero(
                    context_ids == np.arange(len(context_ids))
                )
                discount_mass = np.bincount(context_ids, ngram_discounts).take(
                    context_ids
                )
                backoffs = discount_mass / np.bincount(context_ids, counts).take(
                    context_ids
                )
                yield route_to_lanes(
                    _CONTEXTS,
                    ngrams[:-1].take(unique_contexts, axis=1),
                    shares=backoffs[unique_contexts],
                )
            next_order_columns = (
                {"shares": backoffs} if order < codec.settings.order else {}
            )
            yield route_to_lanes(
                _NGRAMS,
                ngrams,
                ratios=(counts - ngram_discounts) / discount_mass,
                **next_order_columns,
            )

    return _build_messages(model.shards[order], build_batch_messages)


def _build_requests(
    texts: DataFrame, codec: NgramCodec, lanes: dict[int, range]
) -> DataFrame:
    """Pack each document slice's n-grams into one request per shard in `lanes`, tagging each with a document index."""

    def build_batch_messages(batch: pa.RecordBatch) -> Iterator[list[dict]]:
        partition_id = TaskContext.get().partitionId()
        for chunk in arrays.slice_by_weight(
            arrays.value_lengths(batch[TEXT]), 2 * arrays.SLICE_BYTES
        ):
            ngrams, doc_indices = codec.encode(batch[TEXT][chunk])
            doc_ids = batch[DOC_ID][chunk].to_numpy()
            requests = []
            for shard, indices in group_by_selected_shards(
                codec.scoring_shards(ngrams), lanes
            ):
                packed_indices, payload = codec.pack(ngrams, indices)
                has_ngrams = (
                    np.bincount(
                        shard_doc_indices := doc_indices[packed_indices],
                        minlength=len(doc_ids),
                    )
                    > 0
                )
                local_doc_indices = (np.cumsum(has_ngrams) - 1).astype(np.uint32)[
                    shard_doc_indices
                ]
                routing = {
                    "lane": lanes[shard][partition_id % len(lanes[shard])],
                    "origin": partition_id,
                }
                payload |= {
                    "numbers": pack(local_doc_indices),
                    "doc_ids": pack(doc_ids[has_ngrams]),
                }
                requests.append(
                    {
                        **routing,
                        "kind": _REQUESTS,
                        "size": len(packed_indices),
                        **payload,
                    }
                )
            yield requests

    return _build_messages(texts, build_batch_messages)


class _ModelShard:
    """Log-probability lookup tables for the n-grams and contexts whose last word or word pair maps to one shard."""

    def __init__(
        self, weights: list[dict], codec: NgramCodec, unigram_stats: _UnigramStats
    ) -> None:
        def load_table(kind: int, order: int, *columns: str) -> tuple:
            parts = [
                message
                for message in weights
                if (message["kind"], message["order"]) == (kind, order)
            ]
            ngrams = np.hstack(
                [
                    np.zeros((order, 0), np.uint64),
                    *(codec.unpack(part, order) for part in parts),
                ]
            )
            values = (
                np.hstack(
                    [
                        np.zeros(0),
                        *(unpack_dictionary_encoded(part[name]) for part in parts),
                    ]
                )
                for name in columns
            )
            return ngrams, HashIndex(hash_ngrams(ngrams)), *values

        # Each array of terms ends with a sentinel 0, which is used for keys missing from its index.
        self._coder = codec
        self._unseen_term = math.log(unigram_stats.share * unigram_stats.even)
        self._tables = {}
        lower_order_index = None
        lower_order_probs = unigram_stats.even
        for order in range(1, codec.settings.order + 1):
            is_highest_order = order == codec.settings.order
            ngrams, index, ratios, *backoffs = load_table(
                _NGRAMS, order, "ratios", *([] if is_highest_order else ["shares"])
            )
            if order > 1:
                lower_order_probs = lower_order_probs[
                    lower_order_index.find(hash_ngrams(ngrams[1:]))
                ]
            self._tables[order] = [
                (index, np.append(np.log1p(ratios / lower_order_probs), 0))
            ]
            if not is_highest_order:
                lower_order_index = index
                lower_order_probs = backoffs[0] * (ratios + lower_order_probs)
                _, context_index, context_backoffs = load_table(
                    _CONTEXTS, order, "shares"
                )
                self._tables[order].append(
                    (context_index, np.append(np.log(context_backoffs), 0))
                )

    def answer(self, request: dict) -> pa.RecordBatch:
        """Sum terms per document. Each n-gram contributes both for its last word and as the next word's context."""
        ngrams = self._coder.unpack(request, self._coder.settings.order)
        is_token = ngrams[-1] != BEGIN
        terms = is_token * self._unseen_term
        for order, tables in self._tables.items():
            keys = hash_ngrams(ngrams[-order:])
            for index, values in tables:
                terms += values.take(index.find(keys))
        doc_indices = unpack(request["numbers"], np.uint32)
        columns = {"n_tokens": is_token, "units": np.rint(terms / _LOG_UNIT)}
        packed = {
            name: pack(np.bincount(doc_indices, column).astype(np.int64))
            for name, column in columns.items()
        }
        return pa.RecordBatch.from_pylist(
            [{"origin": request["origin"], DOC_ID: request["doc_ids"], **packed}]
        )


def _process_requests(
    batches: Iterator[pa.RecordBatch], codec: NgramCodec, unigram_stats: _UnigramStats
) -> Iterator[pa.RecordBatch]:
    """Score requests as a stream, keeping only one model shard in memory at a time."""
    messages = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for _, lane_messages in groupby(messages, itemgetter("lane")):
        weights, shard = [], None
        for message in lane_messages:
            if message["kind"] == _REQUESTS:
                shard = shard or _ModelShard(weights, codec, unigram_stats)
                yield shard.answer(message)
            else:
                weights.append(message)


def _aggregate_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one requesting task's responses per document, keeping only the running totals and one batch in memory."""
    totals = []
    for batch in batches:
        batch_sums = pa.table(
            {
                name: np.concatenate(
                    [unpack(packed, np.int64) for packed in batch[name].to_pylist()]
                )
                for name in _SUM_COLUMNS
            }
        )
        grouped = pa.concat_tables([*totals, batch_sums]).group_by(
            DOC_ID, use_threads=False
        )
        totals = [
            grouped.aggregate([("n_tokens", "sum"), ("units", "sum")]).rename_columns(
                list(_SUM_COLUMNS)
            )
        ]
    yield from totals[0].to_batches()
