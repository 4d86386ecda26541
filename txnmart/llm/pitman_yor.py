"""Distributed training and scoring of a hierarchical Pitman-Yor bigram language model.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the target words that follow
it. Each table in a context restaurant is a customer of one shared parent restaurant with a uniform base distribution.
A Gibbs sweep resamples all context restaurants given the parent, and then the parent given the context restaurants.
Token probabilities are averaged over the samples from several sweeps.

The model is not pruned, and no task loads all of it. The vocabulary is partitioned into *bands*, and each bigram is
assigned to the *cell* given by the bands of its two words, so even the most frequent context is spread over a row of
cells. Each sweep replicates a band's totals to its row and column, then aggregates the new table counts by band. Random
draws are seeded by cell and sweep, so task retries are deterministic and scoring can recompute a sample instead of
storing it. Words are identified by 63-bit hashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import partial
from itertools import chain, groupby, islice
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    lit,
    log2,
    sequence,
    try_element_at,
    when,
    zeroifnull,
)

from txnmart.llm.arrays import lengths_to_offsets, find_runs, mix_hash64
from txnmart.llm.batches import (
    merge_partial_sums,
    bucket_partial_sums,
    map_groups,
    iter_text_chunks,
)
from txnmart.llm.frames import deduplicate_documents, materialize_and_free_shuffles
from txnmart.llm.packing import pack_arrays, unpack_arrays
from txnmart.llm.seating import PitmanYor
from txnmart.llm.words import hash_words
from txnmart.operators.frames import union_all
from txnmart.session import get_shuffle_partitions

# Maximum number of frequent words encoded by rank instead of by hash. The encoding only reduces shuffle size, and this
# limit bounds the one lookup table that is sent to every task.
MAX_FREQUENT_WORDS = 1 << 19
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# End-of-text token, also used as the context of a text's first word.
_BOUNDARY_TOKEN = 0
_MESSAGE_SCHEMA = "place long, part long, sweep long, data binary"
_SCORE_SCHEMA = """bundle long, doc_id array<long>, n_tokens array<long>, n_known array<long>,
    base_score array<double>, score array<double>"""


class _MessageType(IntEnum):
    """Payload type of a message. A cell receives its messages in this order."""

    CONTEXT_WORDS = 0
    DISH_WORDS = 1
    CONTEXT_TABLES = 2
    DISH_TABLES = 3
    PAIRS = 4
    TOKENS = 5


@dataclass(frozen=True)
class SamplingConfig:
    """Sampler settings. Keeps ``samples`` sweeps after ``burn_in`` sweeps; ``tokens_per_cell`` bounds task memory."""

    contexts: PitmanYor = PitmanYor(discount=0.75, strength=1.0)
    parent: PitmanYor = PitmanYor(discount=0.6, strength=1.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    tokens_per_cell: int = 4_000_000


@dataclass(frozen=True)
class _ChainState:
    """Sampler state shared by all tasks. ``parent_totals`` holds the parent's customer and table counts per sweep."""

    sampling: SamplingConfig
    bands: int
    tokens: int
    words: int
    parent_totals: tuple[tuple[int, int], ...] = ()

    def random(self, *seed_keys: int) -> np.random.Generator:
        return np.random.default_rng([self.sampling.seed, len(seed_keys), *seed_keys])

    def parent_chances(self, sweep: int, packed_counts: bytes) -> np.ndarray:
        """Return the parent probability of each word in a band, followed by that of the unknown word."""
        customers, tables = (
            np.append(values, 0) for values in unpack_arrays(packed_counts)
        )
        parent = self.sampling.parent
        totals = self.parent_totals[sweep]
        return parent.own_share(customers, tables, totals[0]) + parent.parent_share(
            *totals
        ) / (self.words + 1)

    def seat(
        self,
        cell: int,
        sweep: int,
        bigrams: Sequence[np.ndarray],
        messages: Mapping[tuple, bytes],
    ) -> np.ndarray:
        """Sample the table counts of a cell's bigrams for one sweep, given the previous sweep's totals."""
        (contexts, targets, customers), process = bigrams, self.sampling.contexts
        if sweep == 0:
            return process.first_seating(customers)
        (total_tables,) = unpack_arrays(
            messages[_MessageType.CONTEXT_TABLES, sweep - 1]
        )
        # Seed by band, because all cells in a row must sample the same weight for a given context.
        weights = process.draw_table_weight(
            total_tables,
            self.random(sweep, _MessageType.CONTEXT_TABLES, cell // self.bands),
        )
        parent_probs = self.parent_chances(
            sweep - 1, messages[_MessageType.DISH_TABLES, sweep - 1]
        )
        rng = self.random(sweep, _MessageType.PAIRS, cell)
        return process.draw_tables(
            customers, weights[contexts] * parent_probs[targets], rng
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model whose data is materialized in the shared scratch directory."""

    chain: _ChainState
    common_words: np.ndarray
    parcels: DataFrame
    salts: Mapping[int, int]

    @property
    def train_tokens(self) -> int:
        return self.chain.tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each ``doc_id``.

        A text is tokenized into ASCII-lowercased words plus an end-of-text token; a null or empty text has only that
        token. ``score`` is the log10 probability of the tokens under this model, and ``base_score`` under a smoothed
        unigram model. All out-of-vocabulary words map to one unknown word. Duplicate ids are deduplicated by keeping
        the maximum text, and rows with a null id are dropped.
        """
        num_cells = self.chain.bands**2
        partition_tokens = partial(
            _partition_tokens,
            common_words=self.common_words,
            bands=self.chain.bands,
            salts=self.salts,
        )
        salts = create_map(*map(lit, chain.from_iterable(self.salts.items()))).cast(
            "map<long,long>"
        )
        last_replica = col("place") + num_cells * (
            coalesce(try_element_at(salts, "place"), lit(1)) - 1
        )
        salted_model = self.parcels.withColumn(
            "place",
            explode(sequence("place", last_replica, lit(num_cells).cast("long"))),
        )
        messages = salted_model.unionByName(
            deduplicate_documents(docs).mapInArrow(partition_tokens, _MESSAGE_SCHEMA)
        )
        score_cell = partial(
            _score_cell,
            state=self.chain,
            bundles=max(num_cells, get_shuffle_partitions(docs.sparkSession)),
        )
        totals = merge_partial_sums(
            map_groups(messages, ["place"], score_cell, _SCORE_SCHEMA, ["part"])
        )
        return totals.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def fit_pitman_yor(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Fit a model on the full ``text`` of every row. Duplicate rows are counted, and null text is treated as empty.

    A model fitted on no rows contains only the unknown word, so it assigns probability 1 to every text.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    vocabulary = materialize_and_free_shuffles(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    common_words = _get_most_frequent_words(vocabulary)
    bands = max(
        3,
        ceil(sqrt(num_tokens / config.tokens_per_cell)),
        ceil(4 * vocab_size / config.tokens_per_cell),
    )
    state = _ChainState(config, bands, num_tokens, vocab_size)

    word_messages = vocabulary.mapInArrow(
        partial(_partition_words, common_words=common_words, bands=bands),
        _MESSAGE_SCHEMA,
    )
    band_vocab = materialize_and_free_shuffles(
        map_groups(
            word_messages.unionByName(_empty_band_messages(docs, bands)),
            ["place"],
            _merge_band,
            _MESSAGE_SCHEMA,
        )
    )
    bigram_messages = texts.mapInArrow(
        partial(_partition_bigrams, common_words=common_words, bands=bands),
        _MESSAGE_SCHEMA,
    )
    cells = bigram_messages.unionByName(_replicate_to_cells(band_vocab, bands))
    cells = materialize_and_free_shuffles(
        map_groups(
            cells, ["place"], _merge_cell, f"{_MESSAGE_SCHEMA}, tokens long", ["part"]
        )
    )
    bigrams = cells.drop("tokens")

    history: list[DataFrame] = []
    for sweep in range(1 + config.burn_in + config.samples):
        sample_cell, sample_parent = (
            partial(step, state=state, sweep=sweep)
            for step in (_sample_cell_seating, _sample_parent_seating)
        )
        table_counts = map_groups(
            union_all([bigrams, *history[-1:]]), ["place"], sample_cell, _MESSAGE_SCHEMA
        )
        totals = materialize_and_free_shuffles(
            map_groups(
                table_counts,
                ["place", "part"],
                sample_parent,
                f"{_MESSAGE_SCHEMA}, customers long, tables long",
            )
        )
        parent_totals = tuple(totals.agg(F.sum("customers"), F.sum("tables")).first())
        state = replace(state, parent_totals=(*state.parent_totals, parent_totals))
        history.append(_replicate_to_cells(totals.drop("customers", "tables"), bands))

    # Salt cells skewed by a very frequent bigram so that several tasks score them, each with a replica of the cell.
    salts = cells.select(
        "place", F.ceil(col("tokens") / (2 * config.tokens_per_cell)).alias("salts")
    )
    messages = union_all(
        [bigrams, _replicate_to_cells(band_vocab, bands), *history[config.burn_in :]]
    )
    return PitmanYorModel(
        state, common_words, messages, dict(salts.where(col("salts") > 1).collect())
    )


def _get_most_frequent_words(vocabulary: DataFrame) -> np.ndarray:
    """Return up to ``MAX_FREQUENT_WORDS`` words by descending count, using a cutoff from a histogram of <= 1,024 rows."""
    count_bin = floor(16 * log2("count")).alias("level")
    histogram = np.array(
        vocabulary.groupBy(count_bin).count().orderBy(desc("level")).collect()
    ).reshape(-1, 2)
    cutoff_bin = histogram[histogram[:, 1].cumsum() > MAX_FREQUENT_WORDS, 0].max(
        initial=-1
    )
    frequent_words = vocabulary.where(count_bin > int(cutoff_bin)).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _empty_band_messages(docs: DataFrame, bands: int) -> DataFrame:
    """Create an empty vocabulary message per band, so that every band and cell exists even for a tiny corpus."""
    values = {
        "part": int(_MessageType.CONTEXT_WORDS),
        "sweep": 0,
        "data": pack_arrays(*np.zeros((2, 0), np.int64)),
    }
    band_ids = docs.sparkSession.range(bands, numPartitions=1).toDF("place")
    return band_ids.withColumns({name: lit(value) for name, value in values.items()})


def _replicate_to_cells(messages: DataFrame, bands: int) -> DataFrame:
    """Replicate each band's context messages to its row of cells, and its target-word messages to its column."""
    is_context = col("part").isin(
        int(_MessageType.CONTEXT_WORDS), int(_MessageType.CONTEXT_TABLES)
    )
    band, other_band = col("place"), col("other")
    cell = when(is_context, band * bands + other_band).otherwise(
        other_band * bands + band
    )
    all_bands = explode(sequence(lit(0), lit(bands - 1)))
    return (
        messages.withColumn("other", all_bands).withColumn("place", cell).drop("other")
    )


def _build_messages(
    payloads: Mapping[int, bytes],
    message_type: _MessageType,
    sweep: int = 0,
    **extra_columns: int,
) -> pa.RecordBatch:
    partition_ids = pa.array(list(payloads), pa.int64())
    constant_column = partial(np.full, len(payloads), dtype=np.int64)
    columns = {
        "place": partition_ids,
        "part": constant_column(message_type),
        "sweep": constant_column(sweep),
        "data": pa.array(payloads.values(), pa.binary()),
    }
    return pa.record_batch(
        columns
        | {name: constant_column(value) for name, value in extra_columns.items()}
    )


def _group_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each partition id with the indices where it occurs, in ascending order."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    for start, length in zip(*find_runs(partition_ids[order])):
        yield int(partition_ids[order[start]]), order[start : start + length]


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=0)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens and the token count per text. Rolling the tokens by one gives their contexts."""
    hashes, lengths = hash_words(texts)
    words = np.maximum((hashes >> np.uint64(1)).view(np.int64), MAX_FREQUENT_WORDS)
    return (
        np.insert(words, lengths_to_offsets(lengths)[1:], _BOUNDARY_TOKEN),
        lengths + 1,
    )


def _encode_words(words: np.ndarray, frequent_index: pd.Index) -> np.ndarray:
    """Encode frequent words by rank and all others by hash. A word's band is its code modulo the number of bands."""
    ranks = frequent_index.get_indexer(words)
    return np.where(ranks < 0, words, ranks)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        starts, counts = find_runs(words := np.sort(_tokens(chunk["text"])[0]))
        yield pa.record_batch([words[starts], counts], ["word", "count"])


def _partition_words(
    batches: Iterator[pa.RecordBatch], common_words: np.ndarray, bands: int
) -> Iterator[pa.RecordBatch]:
    frequent_index = pd.Index(common_words)
    for batch in batches:
        (codes, band), counts = (
            np.divmod(_encode_words(batch["word"].to_numpy(), frequent_index), bands),
            batch["count"].to_numpy(),
        )
        yield _build_messages(
            {
                band_id: pack_arrays(codes[idx], counts[idx])
                for band_id, idx in _group_by_partition(band)
            },
            _MessageType.CONTEXT_WORDS,
        )


def _merge_band(band: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Merge a band's word codes and counts, sorted by code. Later stages identify a word by its index in this order."""
    codes, counts = map(
        np.concatenate, zip(*(unpack_arrays(row["data"]) for row in rows))
    )
    order = np.argsort(codes)
    payload = pack_arrays(_delta_encode(codes[order]), counts[order])
    return (
        _build_messages({band: payload}, message_type)
        for message_type in (_MessageType.CONTEXT_WORDS, _MessageType.DISH_WORDS)
    )


def _unpack_band(payload: bytes) -> tuple[pd.Index, np.ndarray]:
    """Return a band's word codes and counts, with a trailing count of 0 for the unknown word (index -1)."""
    deltas, counts = unpack_arrays(payload)
    return pd.Index(deltas.cumsum()), np.append(counts, 0)


def _partition_bigrams(
    batches: Iterator[pa.RecordBatch], common_words: np.ndarray, bands: int
) -> Iterator[pa.RecordBatch]:
    """Partition bigrams by cell, pre-aggregating so that even the most frequent one shuffles one entry per chunk."""
    frequent_index = pd.Index(common_words)
    for chunk in iter_text_chunks(batches):
        token_ids, unique_codes = pd.factorize(
            _encode_words(_tokens(chunk["text"])[0], frequent_index), sort=True
        )
        codes, band = np.divmod(unique_codes, bands)
        starts, counts = find_runs(
            bigrams := np.sort(np.roll(token_ids, 1) << 32 | token_ids)
        )
        contexts, targets = bigrams[starts] >> 32, bigrams[starts] & 0xFFFFFFFF
        cells = _group_by_partition(band[contexts] * bands + band[targets])
        payloads = {
            cell: pack_arrays(
                _delta_encode(codes[contexts[idx]]), codes[targets[idx]], counts[idx]
            )
            for cell, idx in cells
        }
        yield _build_messages(payloads, _MessageType.PAIRS)


def _merge_cell(cell: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Sum a cell's counts per distinct bigram. Bigrams are sorted and stored as word indices within their bands."""
    context_index, target_index = (
        _unpack_band(row["data"])[0] for row in islice(rows, 2)
    )
    bigrams = [np.zeros(0, np.int64)]
    counts = [np.zeros(0, np.int64)]
    for context_deltas, target_codes, partial_counts in (
        unpack_arrays(row["data"]) for row in rows
    ):
        bigrams.append(
            context_index.get_indexer(context_deltas.cumsum()) << 32
            | target_index.get_indexer(target_codes)
        )
        counts.append(partial_counts.astype(np.int32))
    bigrams = np.concatenate(bigrams)
    counts = np.concatenate(counts)
    counts = counts[np.argsort(bigrams)]
    bigrams.sort()
    starts, _ = find_runs(bigrams)
    bigrams = bigrams[starts]
    counts = np.add.reduceat(counts, starts)
    yield _build_messages(
        {cell: pack_arrays(_delta_encode(bigrams >> 32), bigrams & 0xFFFFFFFF, counts)},
        _MessageType.PAIRS,
        tokens=counts.sum(),
    )


def _unpack_bigrams(
    messages: Mapping[tuple, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    context_deltas, targets, customers = unpack_arrays(messages[_MessageType.PAIRS, 0])
    return context_deltas.cumsum(), targets, customers


def _sample_cell_seating(
    cell: int, rows: Iterator[dict], state: _ChainState, sweep: int
) -> Iterator[pa.RecordBatch]:
    """Run the first phase of a sweep: sample a cell's table counts and send the per-word sums to both of its bands."""
    messages = {(row["part"], row["sweep"]): row["data"] for row in rows}
    bigrams = _unpack_bigrams(messages)
    tables = state.seat(cell, sweep, bigrams, messages)
    for band, message_type, words in zip(
        divmod(cell, state.bands),
        (_MessageType.CONTEXT_TABLES, _MessageType.DISH_TABLES),
        bigrams,
    ):
        yield _build_messages(
            {band: pack_arrays(np.bincount(words, tables).astype(np.int64))},
            message_type,
            sweep,
        )


def _sample_parent_seating(
    key: tuple[int, int], rows: Iterator[dict], state: _ChainState, sweep: int
) -> Iterator[pa.RecordBatch]:
    """Run the second phase of a sweep: sum a band's table counts, and seat the target-word sums as parent customers."""
    (band, message_type), total = key, np.zeros(0, np.int64)
    for (partial_counts,) in (unpack_arrays(row["data"]) for row in rows):
        shorter, total = sorted([total, partial_counts], key=len)
        total[: len(shorter)] += shorter
    if message_type == _MessageType.CONTEXT_TABLES:
        yield _build_messages(
            {band: pack_arrays(total)}, message_type, sweep, customers=0, tables=0
        )
        return
    parent = state.sampling.parent
    weight = parent.draw_table_weight(
        state.parent_totals[-1][1] if sweep else state.words, state.random(sweep)
    )
    tables = parent.draw_tables(
        total,
        np.full(len(total), weight / (state.words + 1)),
        state.random(sweep, message_type, band),
    )
    yield _build_messages(
        {band: pack_arrays(total, tables)},
        message_type,
        sweep,
        customers=total.sum(),
        tables=tables.sum(),
    )


def _partition_tokens(
    batches: Iterator[pa.RecordBatch],
    common_words: np.ndarray,
    bands: int,
    salts: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    """Route each token, with its context and document id, to a replica of its cell chosen by hashing the id."""
    frequent_index = pd.Index(common_words)
    hot_cells = pd.Index(list(salts))
    replica_counts = np.array([*salts.values(), 1])
    for chunk in iter_text_chunks(batches):
        (words, lengths), doc_ids = _tokens(chunk["text"]), chunk["doc_id"].to_numpy()
        codes, band = np.divmod(_encode_words(words, frequent_index), bands)
        contexts, cells = np.roll(codes, 1), np.roll(band, 1) * bands + band
        doc_indices = np.repeat(np.arange(len(doc_ids)), lengths)
        salt = (
            mix_hash64(doc_ids.view(np.uint64)).view(np.int64)[doc_indices]
            % replica_counts[hot_cells.get_indexer(cells)]
        )
        partitions = _group_by_partition(cells + salt * bands**2)
        payloads = {
            partition_id: _pack_tokens(
                doc_ids[doc_indices[idx]], contexts[idx], codes[idx]
            )
            for partition_id, idx in partitions
        }
        yield _build_messages(payloads, _MessageType.TOKENS)


def _pack_tokens(
    doc_ids: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> bytes:
    starts, lengths = find_runs(doc_ids)
    header = pack_arrays(_delta_encode(doc_ids[starts]).view(np.uint64), lengths)
    return len(header).to_bytes(4) + header + pack_arrays(contexts, targets)


def _unpack_tokens(payload: bytes) -> tuple[np.ndarray, ...]:
    """Return the document ids, their token counts in this payload, and each token's context code and target code."""
    header_end = 4 + int.from_bytes(payload[:4])
    id_deltas, lengths = unpack_arrays(payload[4:header_end])
    return id_deltas.cumsum(), lengths, *unpack_arrays(payload[header_end:])


def _score_cell(
    place: int, rows: Iterator[dict], state: _ChainState, bundles: int
) -> Iterator[pa.RecordBatch]:
    """Load the cell's shard of the model, then score its tokens as a stream."""
    messages = {}
    for message_type, group in groupby(rows, itemgetter("part")):
        if message_type == _MessageType.TOKENS:
            scorer = _CellScorer(place % state.bands**2, messages, state)
            yield from bucket_partial_sums(
                (scorer.score(*_unpack_tokens(row["data"])) for row in group), bundles
            )
        else:
            messages |= {(message_type, row["sweep"]): row["data"] for row in group}


class _CellScorer:
    """Recomputes one cell's post-burn-in samples and sums the scores of the cell's tokens per document."""

    def __init__(self, cell: int, messages: Mapping[tuple, bytes], state: _ChainState):
        # Every token is the context of exactly one token, so a word's count equals its restaurant's customer count.
        self._contexts, customers = _unpack_band(
            messages[_MessageType.CONTEXT_WORDS, 0]
        )
        self._dishes, counts = _unpack_band(messages[_MessageType.DISH_WORDS, 0])
        self._base = np.log10(
            (counts + BASE_SMOOTHING)
            / (state.tokens + BASE_SMOOTHING * (state.words + 1))
        )

        process = state.sampling.contexts
        sample_sweeps = range(state.sampling.burn_in + 1, len(state.parent_totals))
        contexts, targets, bigram_counts = bigrams = _unpack_bigrams(messages)
        mean_tables = sum(
            state.seat(cell, sweep, bigrams, messages) for sweep in sample_sweeps
        ) / len(sample_sweeps)
        self._pairs = pd.Index(contexts << 32 | targets)
        self._own = np.append(
            process.own_share(bigram_counts, mean_tables, customers[contexts]), 0
        )
        tables_per_sweep = (
            np.append(*unpack_arrays(messages[_MessageType.CONTEXT_TABLES, sweep]), 0)
            for sweep in sample_sweeps
        )
        self._to_parent = np.column_stack(
            [process.parent_share(customers, tables) for tables in tables_per_sweep]
        ) / len(sample_sweeps)
        self._parent = np.column_stack(
            [
                state.parent_chances(s, messages[_MessageType.DISH_TABLES, s])
                for s in sample_sweeps
            ]
        )

    def score(
        self,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> pa.RecordBatch:
        contexts = self._contexts.get_indexer(contexts)
        targets = self._dishes.get_indexer(targets)
        backoff_probs = np.einsum(
            "ij,ij->i",
            self._to_parent.take(contexts, axis=0),
            self._parent.take(targets, axis=0),
        )
        probs = (
            self._own[self._pairs.get_indexer(contexts << 32 | targets)] + backoff_probs
        )
        per_token = {
            "n_known": (targets >= 0).astype(int),
            "base_score": self._base[targets],
            "score": np.log10(probs),
        }
        sums = {
            name: np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": doc_ids, "n_tokens": lengths} | sums)
