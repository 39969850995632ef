"""Candidate generation on Spark for an exact Jaccard self-join (PPJoin: Xiao, Wang, Lin and Yu, WWW 2008).

A *set* is a row with a unique ``id`` that defines its order, its ``size``, its ``prefix`` (its rarest
tokens) and a bitmap in ``bits_low`` and ``bits_high``. Two sets are candidates only if they pass four filters,
none of which produces false negatives:

- prefix: they share prefix tokens. Large sets get longer prefixes and must then share several.
- length: their sizes are close enough.
- position: enough tokens follow a shared token in both sets.
- bitmap: the Hamming distance is small enough, where each token flips one bit (Sandes, Teodoro and Melo, 2020).

A set emits one *posting* per prefix token and is compared with the other sets in the same *cell* (join bucket).
Postings far outnumber sets, so those assigned to the same task are packed into one row before the shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.llm.arrays import (
    as_binary,
    as_lists,
    expand_ranges,
    sizes_to_offsets,
    chunk_slices,
    run_starts,
    mix64,
)
from pagereel.llm.words import raw_bytes

SET_SCHEMA = "size bigint, prefix array<bigint>, bits_low bigint, bits_high bigint"
SETS_PER_CELL = 1_024
POSTINGS_PER_TASK = 400_000
MAX_SALTED_TOKENS = 1_000_000
_SAMPLES_PER_CELL = 32
_OVERLAP_PER_EXTRA_TOKEN = 48
_PAIRS_PER_BATCH = 1 << 18
# Unrelated bitmaps differ in about 64 bits, so distances close to that are useless for ranking candidates.
_BITMAP_DISTANCE_THRESHOLD = 40

_POSTING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("cell", "id", "bits_low", "bits_high")]
    + [("size", "<i4"), ("position", "<i4"), ("salted", "?"), ("probe", "?")]
)
_Postings = dict[str, np.ndarray]


@dataclass(frozen=True)
class Jaccard:
    """Size and overlap bounds for a Jaccard threshold. Integer arithmetic preserves pairs exactly at the threshold."""

    numerator: int
    denominator: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        if not 1e-6 <= threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap * self.denominator
            >= (len(left) + len(right) - overlap) * self.numerator
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set needs to match, which is also the minimum size of a matching set."""
        return -(-size * self.numerator // self.denominator)

    def largest_total(self, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum sum of two set sizes for which ``overlap`` meets the threshold."""
        return overlap * (self.numerator + self.denominator) // self.numerator

    def extra_tokens(self, size: np.ndarray) -> np.ndarray:
        """Return the number of prefix tokens beyond those needed to guarantee a single shared token."""
        return self.least_overlap(size) // _OVERLAP_PER_EXTRA_TOKEN


def compute_set_signatures(
    tokens: np.ndarray, offsets: np.ndarray, jaccard: Jaccard
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``SET_SCHEMA`` columns for non-empty lists of unsigned tokens, where smaller tokens are rarer."""
    tokens = tokens.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        tokens[start:stop].sort()
    is_first = run_starts(tokens)
    is_first[offsets[:-1]] = True
    unique_idx = np.flatnonzero(is_first)
    tokens = tokens[unique_idx]
    offsets = np.searchsorted(unique_idx, offsets)
    starts, sizes = offsets[:-1], np.diff(offsets)

    prefix_sizes = np.minimum(
        sizes - jaccard.least_overlap(sizes) + 1 + jaccard.extra_tokens(sizes), sizes
    )
    bits = np.uint64(1) << (tokens & 63)
    bits_high = np.bitwise_xor.reduceat(bits * (tokens >> 6 & 1), starts)
    return {
        "size": sizes,
        "prefix": as_lists(
            sizes_to_offsets(prefix_sizes),
            tokens[expand_ranges(starts, prefix_sizes)[1]].view(np.int64),
        ),
        "bits_low": (np.bitwise_xor.reduceat(bits, starts) ^ bits_high).view(np.int64),
        "bits_high": bits_high.view(np.int64),
    }


class _SkewStats:
    """Total ``postings`` count and per-token salt counts for a DataFrame of sets.

    Salt counts are estimated from a sample and stored only for the hottest tokens. They affect only load balancing.
    """

    def __init__(self, sets_df: DataFrame, sets_per_cell: int):
        stride = max(sets_per_cell // _SAMPLES_PER_CELL, 1)
        sample_df = sets_df.filter(F.xxhash64("id") % stride == 0).select(
            F.explode("prefix").alias("token")
        )
        salts_df = sample_df.groupBy("token").agg(
            F.ceil(F.count("*") * stride / sets_per_cell).alias("salts")
        )
        hot_tokens = (
            salts_df.filter(F.col("salts") > 1)
            .orderBy(F.desc("salts"))
            .limit(MAX_SALTED_TOKENS)
            .toArrow()
        )
        self._table = sets_df.sparkSession.sparkContext.broadcast(hot_tokens)
        self.postings = sets_df.agg(F.sum(F.size("prefix"))).first()[0] or 0

    @property
    def tokens(self) -> np.ndarray:
        return self._table.value["token"].to_numpy()

    def salts(self, tokens: np.ndarray) -> np.ndarray:
        table = self._table.value
        return (
            table["salts"]
            .take(pc.index_in(tokens, table["token"]))
            .fill_null(1)
            .to_numpy()
        )

    def own_salts(self, postings: np.ndarray) -> np.ndarray:
        """Assign salts by hashing set id and token, so groupings vary by token. ``cell`` must still hold the token."""
        hashes = mix64((postings["id"] ^ postings["cell"]).view(np.uint64))
        return hashes.view(np.int64) % self.salts(postings["cell"])


def find_best_candidates(
    sets_df: DataFrame, jaccard: Jaccard, sets_per_cell: int = SETS_PER_CELL
) -> DataFrame:
    """Return the ``id`` of every set that may have a match, with the earlier ``partner`` to verify first, or null.

    Sets sharing a hot token are salted across several cells and compared only within each cell. This resolves
    large near-duplicate groups in linear time; ``find_all_candidates`` then handles the remaining sets.
    """
    skew_stats = _SkewStats(sets_df, sets_per_cell)

    def assign_cells(postings: np.ndarray) -> Iterator[np.ndarray]:
        postings["salted"] = skew_stats.salts(postings["cell"]) > 1
        yield _salt_postings(postings, skew_stats.own_salts(postings))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        postings = _unpack_postings(batches)
        is_candidate = postings["salted"] > 0
        partner = np.zeros_like(postings["id"])
        min_distance = np.full_like(postings["id"], _BITMAP_DISTANCE_THRESHOLD)
        for probe_idx, partner_idx, distance in _filter_pairs(
            postings, postings, jaccard
        ):
            is_candidate[probe_idx] = is_candidate[partner_idx] = True
            np.minimum.at(min_distance, probe_idx, distance)
            is_nearest = distance == min_distance[probe_idx]
            partner[probe_idx[is_nearest]] = postings["id"][partner_idx[is_nearest]]
        partner = pa.array(partner, mask=min_distance == _BITMAP_DISTANCE_THRESHOLD)
        yield pa.record_batch(
            {"id": postings["id"], "partner": partner, "distance": min_distance}
        ).filter(is_candidate)

    postings_df = _build_postings(sets_df, assign_cells, skew_stats.postings)
    candidates_df = postings_df.groupBy("task").applyInArrow(
        select_candidates, "id bigint, partner bigint, distance bigint"
    )
    return candidates_df.groupBy("id").agg(
        F.min_by("partner", "distance").alias("partner")
    )


def find_all_candidates(
    probes_df: DataFrame,
    sets_df: DataFrame,
    jaccard: Jaccard,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Return the distinct pairs of a probe ``id`` and an earlier ``partner`` in ``sets_df`` that pass all filters.

    Hot tokens are salted on both sides, and every probe salt is joined with every set salt. A pair is emitted
    once per shared token, so each probe's partners are collected into lists and counted there. The number of
    shards per list equals the salt count of the hottest token.
    """
    probe_stats = _SkewStats(probes_df, sets_per_cell)
    set_stats = _SkewStats(sets_df, sets_per_cell)
    set_salt_counts = set_stats.salts(set_stats.tokens)
    num_shards = int(set_salt_counts.max(initial=1))

    def assign_cells(postings: np.ndarray, is_probe: bool) -> Iterator[np.ndarray]:
        postings["probe"] = is_probe
        own_stats, other_stats = (
            (probe_stats, set_stats) if is_probe else (set_stats, probe_stats)
        )
        salts = own_stats.own_salts(postings)
        num_replicas = other_stats.salts(postings["cell"])
        for chunk in chunk_slices(num_replicas, POSTINGS_PER_TASK):
            row_idx, other_salt = expand_ranges(0, num_replicas[chunk])
            probe_salt, set_salt = (
                (salts[chunk][row_idx], other_salt)
                if is_probe
                else (other_salt, salts[chunk][row_idx])
            )
            yield _salt_postings(postings[chunk][row_idx], probe_salt << 32 | set_salt)

    def collect_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = _unpack_postings(batches)
        probes, indexed = (
            _select(postings, postings["probe"] == is_probe)
            for is_probe in (True, False)
        )
        for probe_idx, partner_idx, _ in _filter_pairs(probes, indexed, jaccard):
            partners = indexed["id"][partner_idx]
            group_keys = {
                "id": probes["id"][probe_idx],
                "extra": jaccard.extra_tokens(
                    jaccard.least_overlap(probes["size"][probe_idx])
                ),
                "share": mix64(partners.view(np.uint64)).view(np.int64) % num_shards,
            }
            grouped = pa.table({**group_keys, "partner": partners}).group_by(
                list(group_keys), use_threads=False
            )
            yield from grouped.aggregate([("partner", "list")]).to_batches()

    num_hot_cells = int(probe_stats.salts(set_stats.tokens) @ set_salt_counts)
    num_postings = (
        probe_stats.postings + set_stats.postings + 2 * sets_per_cell * num_hot_cells
    )
    postings_df = _build_postings(
        probes_df, partial(assign_cells, is_probe=True), num_postings
    )
    postings_df = postings_df.union(
        _build_postings(sets_df, partial(assign_cells, is_probe=False), num_postings)
    )
    schema = "id bigint, extra bigint, share bigint, partner_list array<bigint>"
    sorted_partners = F.sort_array(F.flatten(F.collect_list("partner_list"))).alias(
        "partners"
    )
    partners_df = (
        postings_df.groupBy("task")
        .applyInArrow(collect_partners, schema)
        .groupBy("id", "extra", "share")
        .agg(sorted_partners)
    )
    frequent_partners = F.filter(
        "partners",
        lambda partner, i: partner == F.get("partners", i + F.col("extra").cast("int")),
    )
    return partners_df.select(
        "id", F.explode(F.array_distinct(frequent_partners)).alias("partner")
    )


def _salt_postings(postings: np.ndarray, salts: np.ndarray) -> np.ndarray:
    postings["cell"] = mix64(
        postings["cell"].view(np.uint64) + mix64(salts.view(np.uint64))
    ).view(np.int64)
    return postings


def _build_postings(
    sets_df: DataFrame,
    assign_cells: Callable[[np.ndarray], Iterator[np.ndarray]],
    num_postings: int,
) -> DataFrame:
    """Pack ``postings`` by ``task``. ``assign_cells`` maps tokens to cells, yielding about ``num_postings`` in total."""
    num_tasks = max(
        num_postings // POSTINGS_PER_TASK + 1,
        sets_df.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_idx, positions = expand_ranges(
                0, batch["prefix"].value_lengths().to_numpy()
            )
            postings = np.zeros(len(set_idx), _POSTING_DTYPE)
            postings["cell"], postings["position"] = (
                batch["prefix"].flatten().to_numpy(),
                positions,
            )
            for name in ("id", "size", "bits_low", "bits_high"):
                postings[name] = batch[name].to_numpy()[set_idx]
            for assigned in assign_cells(postings):
                order = np.argsort(task_ids := assigned["cell"] % num_tasks)
                task_starts = np.flatnonzero(run_starts(task_ids[order]))
                packed = as_binary(
                    np.append(task_starts, len(order)), assigned.take(order)
                )
                yield pa.record_batch(
                    {"task": task_ids[order[task_starts]], "postings": packed}
                )

    return sets_df.select("id", "size", "prefix", "bits_low", "bits_high").mapInArrow(
        pack_postings, "task bigint, postings binary"
    )


def _unpack_postings(batches: Iterator[pa.RecordBatch]) -> _Postings:
    """Unpack a task's postings, sorted by cell and size. Cells are renumbered so ``cell + size`` is the sort key."""
    packed = np.concatenate(
        [raw_bytes(batch["postings"])[0] for batch in batches]
    ).view(_POSTING_DTYPE)
    packed["cell"] = (
        pa.array(packed["cell"]).dictionary_encode().indices.to_numpy().astype(np.int64)
        << 32
    )
    packed = packed.take(np.argsort(packed["cell"] + packed["size"]))
    return {name: packed[name].astype(np.int64) for name in _POSTING_DTYPE.names}


def _select(postings: _Postings, mask: np.ndarray) -> _Postings:
    return {name: column[mask] for name, column in postings.items()}


def _filter_pairs(
    probes: _Postings, indexed: _Postings, jaccard: Jaccard
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe indices, earlier partner indices and bitmap distances for same-cell pairs that pass the filters."""

    def get_max_partner_size(postings: _Postings) -> np.ndarray:
        max_overlap = postings["size"] - (
            postings["position"] - jaccard.extra_tokens(postings["size"])
        ).clip(min=0)
        return (jaccard.largest_total(max_overlap) - postings["size"]).clip(
            0, 2**32 - 1
        )

    sort_keys = indexed["cell"] + indexed["size"]
    max_probe_size = get_max_partner_size(indexed)
    starts = np.searchsorted(
        sort_keys, probes["cell"] + jaccard.least_overlap(probes["size"])
    )
    counts = (
        np.searchsorted(
            sort_keys, probes["cell"] + get_max_partner_size(probes), "right"
        )
        - starts
    ).clip(min=0)
    for chunk in chunk_slices(counts, _PAIRS_PER_BATCH):
        probe_idx, partner_idx = expand_ranges(starts[chunk], counts[chunk])
        probe_idx += chunk.start
        is_candidate = (indexed["id"][partner_idx] < probes["id"][probe_idx]) & (
            probes["size"][probe_idx] <= max_probe_size[partner_idx]
        )
        probe_idx, partner_idx = probe_idx[is_candidate], partner_idx[is_candidate]
        bitmap_xor = [
            (probes[name][probe_idx] ^ indexed[name][partner_idx]).view(np.uint64)
            for name in ("bits_low", "bits_high")
        ]
        distance = np.bitwise_count(bitmap_xor).sum(axis=0, dtype=np.int64)
        total_size = probes["size"][probe_idx] + indexed["size"][partner_idx]
        is_candidate = total_size <= jaccard.largest_total((total_size - distance) // 2)
        yield probe_idx[is_candidate], partner_idx[is_candidate], distance[is_candidate]
