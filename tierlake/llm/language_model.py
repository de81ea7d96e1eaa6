"""Train an n-gram language model on a corpus and score texts with it.

Smoothing is interpolated absolute discounting. N-grams are not pruned, even singletons, so a text
from the training set scores far better than a held-out one.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import cache, cached_property, lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    count,
    desc,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tierlake.llm.arrays import sizes_to_offsets, find, concat_ranges, find_run_starts
from tierlake.llm.documents import Batches, distinct_documents, map_text_blocks
from tierlake.llm.mapped import map_arrays, write_arrays
from tierlake.llm.ngram_counts import (
    END,
    NO_LABEL,
    START,
    get_block_bytes,
    count_paths,
    count_tokens,
    chunk_packed_batches,
    pack_paths,
    get_path_columns,
    extract_paths,
    unpack_paths,
)
from tierlake.llm.ngram_trie import (
    DISCOUNT,
    PROBABILITY_OF_CODE,
    Trie,
    Walks,
    compute_backoff_codes,
    build_trie,
)
from tierlake.llm.parcels import (
    PACKED_SCHEMA,
    group_by_bucket,
    map_buckets,
    pack,
    unpack,
)
from tierlake.llm.steps import stored_steps
from tierlake.sources.folders import StorageFolder
from tierlake.sources.scratch import materialize, create_scratch_dir

ORDER = 3
SHARD_NODES = 1_000_000
SALTING_THRESHOLD_WORDS = 100_000
MAX_MAPPED_BYTES = 1024**3

_TEXT_BYTES_PER_BUCKET = 6 * 1024 * 1024
_SECTIONS = 128
_SCORING_PASSES = 4
_MANIFEST = "model.json"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram trie in a ``folder`` on shared storage, with training corpus statistics.

    Attributes:
        spreads: sorted ``[word, shard count]`` pairs for up to :data:`SALTING_THRESHOLD_WORDS` of
            the most frequent words, whose subtrees are salted across multiple shards. Every other
            word's subtree is stored in a single shard.
        spread_backoffs: ``[word, backoff code]`` pairs for the salted words. They are stored here
            because no single shard has enough data to compute them.
    """

    folder: str
    order: int
    tokens: int
    vocabulary: int
    shards: int
    spreads: list[list[int]]
    size_bytes: int = 0
    spread_backoffs: list[list[int]] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by :func:`train_language_model`."""
        return cls(
            **StorageFolder(spark, folder).read_json(_MANIFEST) | {"folder": folder}
        )

    def spread_of(self, roots: np.ndarray) -> np.ndarray:
        """Return each root's salt factor: the number of shards its subtree is split across."""
        words, salt_factors = self._spread_columns
        return np.append(salt_factors, 1)[find(words, roots)]

    def shard_of(self, roots: np.ndarray, first_labels: np.ndarray) -> np.ndarray:
        """Return the shard id of each path."""
        return (
            roots % self.shards + first_labels % self.spread_of(roots)
        ) % self.shards

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.arrow"

    def open_shard(self, shard: int) -> Trie:
        return Trie(map_arrays(self.shard_file(shard)))

    def walk(self, trie: Trie, path: list[np.ndarray]) -> Walks:
        """Look up paths in their shard's trie, using the global backoffs for salted roots."""
        walks, (words, codes) = trie.walk(*path), self._backoff_columns
        indices = find(words, path[0])
        walks.backoffs[0, indices >= 0] = codes[indices[indices >= 0]]
        return walks

    @cached_property
    def _backoff_columns(self) -> np.ndarray:
        return np.array(self.spread_backoffs, np.int64).reshape(-1, 2).T.copy()

    @cached_property
    def _spread_columns(self) -> np.ndarray:
        return np.array(self.spreads, np.int64).reshape(-1, 2).T.copy()


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    shard_nodes: int = SHARD_NODES,
) -> LanguageModel:
    """Count the n-grams in ``text`` and write the trie to ``folder``, or to a scratch directory.

    Rows are not deduplicated. A null text is treated as empty and has only its end token. A model
    trained on no rows assigns probability 1 to every token.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or create_scratch_dir(spark, "language-model")
    num_buckets = _estimate_num_buckets(texts)
    with stored_steps(spark) as store:
        roots = store(count_tokens(texts, num_buckets))
        words = roots.filter(F.col("root") != START)
        vocab_size, num_tokens = words.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        # Upper bound on the node count: at most one n-gram of each length ends at each token.
        num_shards = math.ceil(
            max(vocab_size + (order - 1) * num_tokens, 1) / shard_nodes
        )
        salt_factor = least(
            ceil(F.col("count") * (2 * num_shards / max(num_tokens, 1))),
            lit(num_shards),
        )
        hot_roots = (
            roots.filter(salt_factor > 1)
            .orderBy(desc("count"), "root")
            .limit(SALTING_THRESHOLD_WORDS)
        )
        salt_factors = sorted(
            map(list, hot_roots.select("root", salt_factor).collect())
        )
        model = LanguageModel(
            folder, order, num_tokens, vocab_size, num_shards, salt_factors
        )

        shard_stats = store(_write_shards(texts, roots, model))
        size_bytes = shard_stats.agg(F.sum("bytes")).first()[0]
        backoffs = _compute_salted_backoffs(shard_stats, hot_roots)
        model = replace(model, size_bytes=size_bytes, spread_backoffs=backoffs)
    StorageFolder(spark, folder).write_json(_MANIFEST, asdict(model))
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Compute ``score``, the base-10 log probability of each text including its end token.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens) and
    ``unigram_score``, the unigram log probability with add-0.5 smoothing.

    If the model fits in ``max_mapped_bytes``, every task memory-maps the whole trie and lookups
    need no shuffle. Otherwise paths are shuffled to their shards and back; the result is the same,
    but is computed eagerly and materialized in scratch storage. A null text is treated as empty.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = distinct_documents(docs, "text")
    if model.size_bytes <= max_mapped_bytes:
        score_blocks = partial(_score_map_side, model=model)
        return map_text_blocks(
            texts, score_blocks, _SCORE_SCHEMA, get_block_bytes(model.shards)
        )

    mappable_shards = max(model.shards * max_mapped_bytes // model.size_bytes, 1)
    section_shards = int(min(math.ceil(model.shards / _SECTIONS), mappable_shards))
    num_buckets = _estimate_num_buckets(texts)
    texts = texts.withColumn(
        "home", pmod(xxhash64("doc_id"), lit(num_buckets)).cast("int")
    )
    # Shuffle data is several times the input size, so keep only one pass on disk at a time.
    num_passes = min(num_buckets, _SCORING_PASSES)
    splits = (texts.filter(F.col("home") % num_passes == i) for i in range(num_passes))
    with stored_steps(docs.sparkSession):
        scores = [
            materialize(_score_by_shuffle(split, model, section_shards))
            for split in splits
        ]
    return reduce(DataFrame.union, scores)


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, section_shards: int
) -> DataFrame:
    """Score texts by shuffling their paths to sections (ranges of consecutive shards) for lookup.

    Results are shuffled back to each document's bucket, ``home``. Texts are partitioned by that
    bucket first, so each packed row of paths yields about one packed row of results instead of
    fragmenting into one per document.
    """
    partitioned_texts = texts.repartition("home").sortWithinPartitions("home")
    route_paths = partial(
        _route_paths_to_sections, model=model, section_shards=section_shards
    )
    walk_paths = partial(_walk_packed_paths, model=model, section_shards=section_shards)
    block_bytes = get_block_bytes(model.shards // section_shards)
    lookup_results = (
        map_text_blocks(partitioned_texts, route_paths, PACKED_SCHEMA, block_bytes)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(walk_paths, PACKED_SCHEMA)
    )
    return map_buckets(
        lookup_results, partial(_score_gathered_walks, model=model), _SCORE_SCHEMA
    )


def _estimate_num_buckets(texts: DataFrame) -> int:
    text_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 12)).first()[
        0
    ]
    return math.ceil((text_bytes or 1) / _TEXT_BYTES_PER_BUCKET)


def _write_shards(
    texts: DataFrame, roots: DataFrame, model: LanguageModel
) -> DataFrame:
    """Shuffle roots and paths by shard, aggregate their counts and write one trie per shard.

    Returns each shard's size in ``bytes`` and its number of ``successors`` per salted ``root``.
    """

    def write_shard(parcels: pa.Table) -> pa.Table:
        path, counts = unpack_paths(parcels, model.order)
        file = model.shard_file(parcels["bucket"][0].as_py())
        size = write_arrays(file, build_trie(path, counts))
        bigram_starts = find_run_starts(*path[:2])
        words, successors = np.unique(
            path[0][bigram_starts[path[1][bigram_starts] >= 0]], return_counts=True
        )
        is_salted = model.spread_of(words) > 1
        return pa.table(
            {
                "bytes": [size],
                "root": [words[is_salted]],
                "successors": [successors[is_salted]],
            }
        )

    # Add placeholder roots that match no token, so that no shard is empty.
    placeholders = texts.sparkSession.range(
        END + 1, END + 1 + model.shards, numPartitions=1
    )
    all_roots = roots.union(placeholders.withColumn("count", lit(0)))
    StorageFolder(texts.sparkSession, model.folder).make()
    route_counts = partial(_route_path_counts, model=model)
    packed = map_text_blocks(
        texts, route_counts, PACKED_SCHEMA, get_block_bytes(model.shards)
    ).union(all_roots.mapInArrow(partial(_route_roots, model=model), PACKED_SCHEMA))
    return map_buckets(
        packed, write_shard, "bytes long, root array<long>, successors array<long>"
    )


def _route_roots(batches: Batches, model: LanguageModel) -> Batches:
    """Pack root counts by shard, replicating salted roots to every shard their subtree spans."""
    for batch in batches:
        salt_factors = model.spread_of(batch["root"].to_numpy())
        roots, counts = (
            np.repeat(column.to_numpy(), salt_factors) for column in batch.columns
        )
        labels = np.full((model.order - 1, len(roots)), NO_LABEL)
        shards = model.shard_of(
            roots, concat_ranges(np.zeros_like(salt_factors), salt_factors)
        )
        yield pack_paths(shards, [roots, *labels], counts)


def _route_path_counts(blocks: Batches, model: LanguageModel) -> Batches:
    for block in blocks:
        path, counts = count_paths(block["text"], model.order)
        yield pack_paths(model.shard_of(*path[:2]), path, counts)


def _compute_salted_backoffs(
    shard_stats: DataFrame, hot_roots: DataFrame
) -> list[list[int]]:
    """Compute each salted word's backoff code from its successor counts across all shards."""
    totals = (
        shard_stats.select(inline(arrays_zip("root", "successors")))
        .groupBy("root")
        .agg(F.sum("successors").alias("successors"))
        .join(hot_roots, "root")
        .toArrow()
        .sort_by("root")
    )
    codes = compute_backoff_codes(
        totals["successors"].to_numpy(), totals["count"].to_numpy()
    )
    return np.column_stack([totals["root"].to_numpy(), codes]).tolist()


def _walk_shards(
    path: list[np.ndarray], model: LanguageModel, get_trie: Callable[[int], Trie]
) -> Walks:
    """Look up paths across shards, with one batched trie walk per shard."""
    walks = Walks.nowhere(len(path[0]), model.order - 1)
    for shard, indices in group_by_bucket(model.shard_of(*path[:2])):
        for out, values in zip(
            walks, model.walk(get_trie(shard), [col[indices] for col in path])
        ):
            out[..., indices] = values
    return walks


def _score_map_side(blocks: Batches, model: LanguageModel) -> Batches:
    get_trie = cache(model.open_shard)
    for block in blocks:
        path, bounds = extract_paths(block["text"], model.order)
        walks = _walk_shards(path, model, get_trie)
        yield _score_documents(
            np.repeat(block["doc_id"].to_numpy(), np.diff(bounds)), walks, model
        )


def _route_paths_to_sections(
    blocks: Batches, model: LanguageModel, section_shards: int
) -> Batches:
    """Pack the path starting at each token by section, with its bucket, doc id and position."""
    for block in blocks:
        path, bounds = extract_paths(block["text"], model.order)
        sizes = np.diff(bounds)
        doc_buckets, doc_ids = (
            np.repeat(block[name].to_numpy(), sizes) for name in ("home", "doc_id")
        )
        positions = concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        yield pack(
            model.shard_of(*path[:2]) // section_shards,
            [doc_buckets, doc_ids, positions, *path],
        )


def _walk_packed_paths(
    batches: Batches, model: LanguageModel, section_shards: int
) -> Batches:
    """Look up packed paths in chunks and repack the results by document bucket."""
    get_trie = lru_cache(section_shards)(model.open_shard)
    dtypes = (np.int32, np.int64, np.int32, *get_path_columns(model.order).values())
    for batch in batches:
        for chunk in chunk_packed_batches(batch):
            doc_buckets, doc_ids, positions, *path = unpack(chunk, dtypes)
            counts, backoffs, prob_codes = _walk_shards(path, model, get_trie)
            yield pack(
                doc_buckets, [doc_ids, positions, counts, *backoffs, *prob_codes]
            )


def _score_gathered_walks(parcels: pa.Table, model: LanguageModel) -> pa.Table:
    """Restore one bucket's lookup results to token order and score its documents."""
    max_context = model.order - 1
    dtypes = (np.int64, np.int32, np.int64) + (np.uint16,) * 2 * max_context
    doc_ids, positions, counts, *codes = unpack(parcels, dtypes)
    unique_ids, sizes = np.unique(doc_ids, return_counts=True)
    sort_indices = np.empty(len(positions), np.int64)
    sort_indices[
        sizes_to_offsets(sizes)[np.searchsorted(unique_ids, doc_ids)] + positions
    ] = np.arange(len(positions))
    codes = np.stack([column[sort_indices] for column in codes])
    walks = Walks(counts[sort_indices], codes[:max_context], codes[max_context:])
    return pa.table(_score_documents(np.repeat(unique_ids, sizes), walks, model))


def _score_documents(
    doc_ids: np.ndarray, walks: Walks, model: LanguageModel
) -> pa.RecordBatch:
    """Score complete documents from the trie walks starting at each token, given in token order."""
    num_tokens = model.tokens
    vocab_size = model.vocabulary
    # Distribute the discounted unigram mass uniformly over the vocabulary and the unknown word.
    floor = DISCOUNT * vocab_size / num_tokens / (vocab_size + 1) if num_tokens else 1.0
    probabilities = (walks.counts - DISCOUNT).clip(min=0) / max(num_tokens, 1) + floor
    for context_len, codes in enumerate(zip(walks.backoffs, walks.shares), start=1):
        backoffs, discounted_probs = (
            PROBABILITY_OF_CODE[np.roll(c, context_len)] for c in codes
        )
        probabilities = discounted_probs + backoffs * probabilities
    token_metrics = {
        "n_tokens": np.ones(len(doc_ids), np.int64),
        "n_known": (walks.counts > 0).astype(np.int64),
        "unigram_score": np.log10(
            (walks.counts + 0.5) / (num_tokens + 0.5 * (vocab_size + 1))
        ),
        "score": np.log10(probabilities),
    }
    doc_starts = find_run_starts(doc_ids)
    for values in token_metrics.values():
        # The start token only provides context and is not scored.
        values[doc_starts] = 0
    sums = {
        name: np.add.reduceat(values, doc_starts)
        for name, values in token_metrics.items()
    }
    return pa.record_batch({"doc_id": doc_ids[doc_starts], **sums})
